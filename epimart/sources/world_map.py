"""World map source: GeoJSON files whose features are country boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    when,
)

from epimart.functions.json_text import is_json_object, json_kind, parse_json
from epimart.functions.names import quoted

# Keep the geometry as a JSON string, because polygons and multipolygons nest to different depths.
FEATURE_COLUMNS = "id string, properties struct<name: string>, geometry string"


def read_features(
    spark: SparkSession,
    path: str,
    array_name: str = "features",
    columns: str = FEATURE_COLUMNS,
) -> DataFrame:
    """Read files that each hold one JSON object, returning a row per element of ``array_name``.

    The job fails if any file is missing that array.
    """
    schema = f"{quoted(array_name)} array<struct<{columns}>>"
    documents = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    error_message = concat(
        col("_metadata.file_path"), lit(f" has no array '{array_name}'")
    )
    return documents.select(
        inline(coalesce(quoted(array_name), raise_error(error_message)))
    )


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten features into ``id``, ``name`` and ``geometry`` columns."""
    return features.select("id", "properties.name", "geometry")


def describe_geometries(features: DataFrame) -> DataFrame:
    """Flatten features and add ``geometry_type`` and ``n_polygons`` columns."""
    geometry = col("geometry")
    raw_type = col("shape.type")
    parsed_geometry = parse_json(geometry, "type variant, coordinates array<string>")
    geometry_type = when(json_kind(raw_type) == "text", raw_type.cast("string"))
    n_polygons = when(col("geometry_type") == "Polygon", 1).when(
        col("geometry_type") == "MultiPolygon", array_size("shape.coordinates")
    )
    return (
        flatten_features(features)
        .withColumn("shape", when(is_json_object(geometry), parsed_geometry))
        .withColumn("geometry_type", geometry_type)
        .withColumn("n_polygons", n_polygons)
        .drop("shape")
    )
