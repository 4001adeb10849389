"""Dataset discovery: anchor links in stored pages, data-file links, download plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.html import absolute_links

# File names that mark a link to a rental data dump.
DATASET_PATTERNS = [
    "listings.csv",
    "calendar.csv",
    "reviews.csv",
    "neighbourhoods.csv",
    "neighbourhoods.geojson",
]


def page_links(pages: DataFrame) -> DataFrame:
    """(page_id, link_no, url) for the absolute anchor targets of HTML pages, in document order."""
    html_pages = pages.where(F.col("content_type").startswith("text/html"))
    return html_pages.select(
        "page_id", F.posexplode(absolute_links("html")).alias("pos", "url")
    ).select("page_id", (F.col("pos") + 1).cast("int").alias("link_no"), "url")


def dataset_links(links: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    """Links whose URL contains one of the data-file names (case-sensitive)."""
    pats = patterns or DATASET_PATTERNS
    cond = F.lit(False)
    for p in pats:
        cond = cond | F.col("url").contains(p)
    return links.where(cond)


def dataset_manifest(links: DataFrame, run_millis: int | F.Column) -> DataFrame:
    """Add file_name, dataset and target = dataset/<run_millis><file_name> for a downloader."""
    millis = run_millis if isinstance(run_millis, F.Column) else F.lit(run_millis)
    file_name = F.substring_index(F.col("url"), "/", -1)
    dataset = F.substring_index(file_name, ".", 1)
    return links.select(
        "page_id",
        "link_no",
        "url",
        dataset.alias("dataset"),
        F.concat(dataset, F.lit("/"), millis.cast("bigint").cast("string"), file_name).alias("target"),
    )
