"""Small data folders built by the tests, in the layout of the real tables."""

from __future__ import annotations

# Eight invented baskets in the distribution-line format (plant, then regions).
EIGHT_BASKETS = [
    "alder,bb,cc,dd,ee,ff",
    "birch,dd,ff",
    "cedar,dd",
    "daisy,cc,ee",
    "elm,bb,dd,ee,ff",
    "fern,ee,ff",
    "gorse,aa,bb,ee",
    "hazel,bb,cc,dd,ee",
]
# The declared universe of the fixture, in declared order; gg has no data.
EIGHT_CODES = ["aa", "bb", "cc", "dd", "ee", "ff", "gg"]


def write_lines(spark, folder: str, lines: list[str], file: str = "plants-000-00.data", codes=None) -> str:
    rows = [(file, i + 1, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, value string").coalesce(1).write.parquet(
        f"{folder}/plant_lines.parquet"
    )
    codes = EIGHT_CODES if codes is None else codes
    spark.createDataFrame(
        [(c, i, c.upper(), "xx") for i, c in enumerate(codes)],
        "code string, pos bigint, region_name string, country string",
    ).coalesce(1).write.parquet(f"{folder}/region_codes.parquet")
    return folder
