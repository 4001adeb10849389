"""SQL fragments shared by the reference queries of the jobs.

The reference queries restate what each job returns in plain SQL (DuckDB
dialect) over tables registered under their own names. Tests compare every
job with its reference query.
"""

from staylens.functions.text import STOP_WORDS


def trimmed(col: str) -> str:
    """SQL for ``col`` without surrounding white space."""
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def parsed_price(col: str = "price") -> str:
    """SQL for the parsed price, null when not a non-negative number."""
    clean = trimmed(f"regexp_replace({col}, '[$,]', '', 'g')")
    return (
        f"CASE WHEN regexp_matches({clean}, '^[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST({clean} AS DECIMAL(38,10)) END"
    )


CURRENT_LISTINGS = """
current_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS rn FROM listings
  ) WHERE rn = 1
)"""

PRICED_LISTINGS = CURRENT_LISTINGS + f""",
priced AS (
  SELECT *, {parsed_price('price')} AS price_value FROM current_listings
)"""

_STOPS = ", ".join("'" + w + "'" for w in STOP_WORDS)
# The same words as TOKEN_PATTERN, without possessive repeats.
_PATTERN = r"[\p{L}\p{N}]+(?:[''.][\p{L}\p{N}]+)*"


def tokens_sql(col: str) -> str:
    """SQL for the list of lower-cased tokens of ``col`` without stop words."""
    return (
        f"list_filter(regexp_extract_all(lower(coalesce({col}, '')), '{_PATTERN}'), "
        f"lambda t: NOT list_contains([{_STOPS}], t))"
    )


SENTIMENT_MODEL = f"""
train_docs AS (
  SELECT row_number() OVER () AS doc_id, CAST(label AS INTEGER) AS label, text
  FROM labelled_reviews WHERE label IN (0, 1) AND text IS NOT NULL
),
n_train AS (SELECT count(*) AS n FROM train_docs),
train_tf AS (
  SELECT doc_id, label, term, count(*) AS tf
  FROM (SELECT doc_id, label, unnest({tokens_sql('text')}) AS term FROM train_docs)
  GROUP BY doc_id, label, term
),
vocabulary AS (
  SELECT term, sum(tf) AS total_tf, count(*) AS df, (SELECT n FROM n_train) AS n_docs,
         1 + ln(CAST((SELECT n FROM n_train) AS DOUBLE) / (count(*) + 1)) AS idf
  FROM train_tf GROUP BY term
  HAVING sum(tf) >= 2 AND count(*) <= 0.99 * (SELECT n FROM n_train)
),
labels_present AS (SELECT DISTINCT label FROM train_docs),
w_ct AS (
  SELECT l.label, v.term, coalesce(s.w, 0.0) AS w_ct
  FROM vocabulary v CROSS JOIN labels_present l
  LEFT JOIN (
    SELECT t.label, t.term, sum(sqrt(t.tf) * v2.idf) AS w FROM train_tf t JOIN vocabulary v2 USING (term)
    GROUP BY t.label, t.term
  ) s ON s.label = l.label AND s.term = v.term
),
w_c AS (SELECT label, sum(w_ct) AS w_c, count(*) AS v FROM w_ct GROUP BY label),
weights AS (
  SELECT w_ct.label, term, ln((w_ct + 1.0) / (w_c + v)) AS log_weight FROM w_ct JOIN w_c USING (label)
),
model AS (
  SELECT v.term, v.idf,
         max(CASE WHEN w.label = 0 THEN w.log_weight END) AS lw_neg,
         max(CASE WHEN w.label = 1 THEN w.log_weight END) AS lw_pos
  FROM vocabulary v JOIN weights w USING (term) GROUP BY v.term, v.idf
)"""

DISTINCT_REVIEWS = """
distinct_reviews AS (
  SELECT review_id, any_value(listing_id) AS listing_id, any_value(comments) AS comments
  FROM reviews GROUP BY review_id
)"""

REVIEW_TF = DISTINCT_REVIEWS + f""",
review_tf AS (
  SELECT review_id, listing_id, term, count(*) AS tf
  FROM (SELECT review_id, listing_id, unnest({tokens_sql('comments')}) AS term FROM distinct_reviews)
  GROUP BY review_id, listing_id, term
)"""

REVIEW_LABELS = REVIEW_TF + """,
review_scores AS (
  SELECT review_id, sum(sqrt(tf) * idf * lw_pos) AS sp, sum(sqrt(tf) * idf * lw_neg) AS sn
  FROM review_tf JOIN model USING (term) GROUP BY review_id
),
review_labels AS (
  SELECT r.review_id, r.listing_id,
         CASE WHEN coalesce(sp, 0.0) > coalesce(sn, 0.0) THEN 1 ELSE 0 END AS label,
         coalesce(sp, 0.0) AS score_positive, coalesce(sn, 0.0) AS score_negative
  FROM distinct_reviews r LEFT JOIN review_scores s USING (review_id)
)"""

DISTINCT_REQUESTS = """
distinct_requests AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ts) AS rn
    FROM preference_messages
  ) WHERE rn = 1
),
valid_requests AS (
  SELECT "partition", "offset", key, ts, value FROM distinct_requests
  WHERE key IS NOT NULL AND regexp_matches(coalesce(value, ''), '^[1-9]{3}$')
)"""

ROUTING_EVENTS = """
routing_events AS (
  SELECT key, ts, 0 AS kind, "partition", "offset", value
  FROM (SELECT DISTINCT * FROM preference_messages) WHERE key IS NOT NULL
  UNION ALL
  SELECT key, ts, 1 AS kind, "partition", "offset", value
  FROM (SELECT DISTINCT * FROM reply_messages) WHERE key IS NOT NULL
)"""

SEEDS = """
popularity AS (SELECT listing_id, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY listing_id),
top_ten AS (SELECT * FROM popularity ORDER BY n_ratings DESC, listing_id LIMIT 10),
names AS (
  SELECT listing_id, """ + trimmed("name") + """ AS name FROM current_listings
  WHERE """ + trimmed("name") + """ IS NOT NULL AND length(""" + trimmed("name") + """) > 0
),
seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY t.listing_id) AS INTEGER) AS slot, t.listing_id, n.name, t.n_ratings
  FROM top_ten t JOIN names n USING (listing_id) ORDER BY t.listing_id LIMIT 3
)"""


def with_ctes(*parts: str) -> str:
    """A WITH clause from CTE fragments."""
    return "WITH " + ",".join(parts) + "\n"
