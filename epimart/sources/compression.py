"""Compression settings for CSV and JSON Lines output."""

# Bundled with Spark, and its overhead is negligible compared with serializing the text.
FAST_CODEC = "lz4"
RECORDS_PER_FILE = 100_000


def compression_options(codec: str | None) -> dict[str, str]:
    """Return writer options to compress text files with ``codec``, or no options if it is None.

    Compressed files are not splittable, so the number of records per file is capped.
    """
    if codec is None:
        return {}
    return {"compression": codec, "maxRecordsPerFile": str(RECORDS_PER_FILE)}
