"""Large report tables partitioned by week, so a job overwrites only the weeks it changes."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_format, lit

from epimart.functions.dates import parse_iso_date, week_start
from epimart.sources.catalog import CatalogTable

_WEEK, _EDITION = "week", "edition"
# Partition value for null or invalid dates. Other weeks use their Monday's date, e.g. 20210405.
_NULL_WEEK_PARTITION = 0


class WeeklyTable:
    """A table stored in ``<view>_weeks``, partitioned by week and version, and exposed as ``view``.

    A rewrite appends a new version (the ``edition`` column) of the affected weeks, then commits by
    recording each week's current version in the catalog. Stale versions are dropped only after the
    commit. Rewrites are therefore atomic for readers, and no file is moved or written twice.
    """

    def __init__(self, view: CatalogTable, date_column: str) -> None:
        self.view = view
        self.editions = view.database.table(f"{view.name}_weeks")
        monday = date_format(week_start(parse_iso_date(col(date_column))), "yyyyMMdd")
        self._week = coalesce(monday.cast("int"), lit(_NULL_WEEK_PARTITION))

    def weeks_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct weeks in ``df``. The result size is bounded by the date range."""
        return {week for (week,) in df.select(self._week).distinct().collect()}

    def read(self, weeks: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows for ``weeks`` (default: all), pruning other partitions."""
        versions = {
            w: v for w, v in self._committed().items() if weeks is None or w in weeks
        }
        return (
            self.editions.read()
            .where(_build_version_predicate(versions))
            .drop(_WEEK, _EDITION)
        )

    def rewrite(self, df: DataFrame, weeks: Collection[int] | None = None) -> None:
        """Overwrite ``weeks`` with ``df``, or the whole table if ``weeks`` is None."""
        weekly_df = df.withColumns({_WEEK: self._week, _EDITION: lit(0)})
        self.editions.ensure(weekly_df.schema, partition_by=[_WEEK, _EDITION])
        # Reserve the version first, so partitions left by an interrupted rewrite are never reused.
        version = (self.editions.mark(_EDITION) or 0) + 1
        self.editions.record({_EDITION: version})
        self.editions.append(weekly_df.withColumn(_EDITION, lit(version)))

        if weeks is None:
            weeks = {partition[_WEEK] for partition in self.editions.partitions()}
        self.editions.record(dict.fromkeys([_EDITION, *map(str, weeks)], version))
        self.settle()

    def settle(self) -> None:
        """Finalize a rewrite: point the view at committed versions and drop stale partitions."""
        current = self._committed()
        self.view.define_view(
            f"SELECT * EXCEPT ({_WEEK}, {_EDITION}) FROM {self.editions.identifier} "
            f"WHERE {_build_version_predicate(current)}"
        )
        existing = self.editions.partitions()
        self.editions.drop_partitions(
            [p for p in existing if p[_EDITION] != current.get(p[_WEEK])]
        )

    def _committed(self) -> dict[int, int]:
        return {
            int(week): v
            for week, v in self.editions.marks().items()
            if week != _EDITION
        }


def _build_version_predicate(versions: Mapping[int, int]) -> str:
    in_list = ", ".join(f"'{week}/{version}'" for week, version in versions.items())
    return f"concat({_WEEK}, '/', {_EDITION}) IN ({in_list})" if versions else "false"
