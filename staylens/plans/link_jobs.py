"""Dataset discovery jobs over crawled portal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import links as LK
from staylens.plans.common import Workspace, write_and_read
from staylens.sources.tables import read_table


def plan_downloads(pages: DataFrame, run_millis: int, path: str) -> DataFrame:
    """Data-file links of the pages with their download targets, stored at ``path``."""
    manifest = LK.dataset_manifest(LK.dataset_links(LK.page_links(pages)), run_millis)
    return write_and_read(manifest, path)


def crawl_millis(pages: DataFrame) -> int:
    """A run stamp derived from the pages: the latest fetch time in milliseconds."""
    value = pages.agg(F.max(F.unix_millis("fetched_at"))).first()[0]
    return int(value or 0)


# ---------------------------------------------------------------- query entry points
def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute anchor targets of every stored HTML page."""
    return LK.page_links(read_table(spark, data_dir, "portal_pages"))


def dataset_link_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to rental data files and where each download is stored."""
    ws = Workspace(spark, data_dir)
    pages = read_table(spark, data_dir, "portal_pages")
    return plan_downloads(pages, crawl_millis(pages), ws.path("results", "download_manifest"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
PAGE_LINKS_SQL = """
WITH visible AS (
  SELECT page_id, regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', ' ', 'g'),
                                 '(?is)<script\\b.*?</script\\s*>', ' ', 'g') AS html
  FROM portal_pages WHERE starts_with(content_type, 'text/html')
),
raw AS (
  SELECT page_id, regexp_extract_all(html, '(?is)<a\\s[^>]*?\\bhref\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s"''>]+)', 1) AS hrefs
  FROM visible
),
decoded AS (
  SELECT page_id, list_filter(list_transform(hrefs, lambda h: replace(replace(replace(replace(replace(replace(
           CASE WHEN starts_with(h, '"') OR starts_with(h, '''') THEN substr(h, 2, length(h) - 2) ELSE h END,
           '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')),
         lambda u: regexp_matches(u, '(?i)^https?://[^\\s/?#]+[^\\s]*$')) AS urls
  FROM raw
)
SELECT page_id, CAST(generate_subscripts(urls, 1) AS INTEGER) AS link_no, unnest(urls) AS url FROM decoded"""

DOWNLOAD_MANIFEST_SQL = """
WITH links AS (""" + PAGE_LINKS_SQL + """),
run AS (SELECT max(epoch_ms(fetched_at)) AS millis FROM portal_pages),
wanted AS (
  SELECT *, regexp_extract(url, '[^/]*$') AS file_name FROM links
  WHERE contains(url, 'listings.csv') OR contains(url, 'calendar.csv') OR contains(url, 'reviews.csv')
     OR contains(url, 'neighbourhoods.csv') OR contains(url, 'neighbourhoods.geojson')
)
SELECT page_id, link_no, url, split_part(file_name, '.', 1) AS dataset,
       split_part(file_name, '.', 1) || '/' || CAST((SELECT millis FROM run) AS VARCHAR) || file_name AS target
FROM wanted"""
