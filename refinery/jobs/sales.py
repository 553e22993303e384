"""Jobs over single sales and homes: merged deliveries, neighbourhoods, prices and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery import jobs
from refinery.plans import history, market, price_model
from refinery.plans import linked_homes as links
from refinery.plans import property_sales as P
from refinery.plans.merged_silver import MergedSilver
from refinery.session import read_table, run_dir

CHANGES_TABLE = "sale_changes"


def silver_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered sale once, after merging the landed files in two runs: all but the newest landing day, then the rest."""
    silver = MergedSilver(spark, run_dir(spark, "merged_silver"))
    lines = jobs.lines(spark, data_dir)
    folder = F.regexp_extract("file_name", "^(.*)/", 1)
    newest = lines.agg(F.max(folder)).first()[0]
    silver.merge(lines.where(folder < newest))
    silver.merge(lines)
    return silver.read(jobs.run_date(spark))


def neighbour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean living and lot area of the homes nearest to each home, in place of the means that exports supply."""
    return market.neighbour_areas(jobs.snapshot(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index of homes sold more than once, which a changing mix of homes doesn't distort."""
    return market.repeat_sales_index(jobs.snapshot(spark, data_dir))


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and trailing yearly median price per zip code and for the whole market."""
    return market.market_report(jobs.snapshot(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str, cutoff: str = price_model.CUTOFF) -> DataFrame:
    """Predicted price of every sale since ``cutoff``, learned from the sales before it."""
    return price_model.predicted_prices(jobs.snapshot(spark, data_dir), cutoff)


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sale with the time it held, kept as a table."""
    return history.keep_history(read_table(spark, data_dir, CHANGES_TABLE))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported sales and total changed afterwards, as late, corrected and withdrawn sales landed."""
    return history.restatements(read_table(spark, data_dir, CHANGES_TABLE))


def linked_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home of every registered id, with homes that were entered under several ids found again."""
    return links.linked_homes(read_table(spark, data_dir, "home_register"))


# -- DuckDB statements of the results, over the input tables ------------------------------------------

_CLEANED_LINES = jobs.silver_outcomes_sql(f"({jobs.landed_rows_sql('file_name', 'line_no')}) landed")
_LAST_LINES = f"""
SELECT {", ".join(f'"{c}"' for c in P.RAW_COLUMNS)} FROM ({jobs.landed_rows_sql('file_name', 'line_no')}) landed
WHERE (file_name, line_no) IN (
  SELECT (l.file_name, l.line_no) FROM (
    SELECT file_name, line_no, row_number() OVER (PARTITION BY t_id, t_date ORDER BY file_name DESC, line_no DESC) AS back
    FROM ({_CLEANED_LINES}) cleaned WHERE outcome = 'kept') l WHERE l.back = 1)
"""
SILVER_MERGE_DELIVERIES_SQL = jobs.silver_sql(f"({_LAST_LINES}) last_lines", jobs.PINNED_RUN_YEAR)

NEIGHBOUR_MEANS_SQL = """
WITH homes AS (SELECT id, lat, long, sqft_living, sqft_lot FROM sales_silver_snapshot
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY "date" DESC, lat, long, sqft_living, sqft_lot) = 1),
pairs AS (SELECT a.id, b.sqft_living, b.sqft_lot, rank() OVER (PARTITION BY a.id ORDER BY round(2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2))))) AS place
          FROM homes a JOIN homes b ON a.id <> b.id)
SELECT h.id, count(p.id) AS n_neighbours, avg(p.sqft_living) AS sqft_living15, avg(p.sqft_lot) AS sqft_lot15
FROM homes h LEFT JOIN (SELECT * FROM pairs WHERE place <= 15) p USING (id) GROUP BY h.id
"""

MARKET_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_silver_snapshot WHERE price > 0 AND isfinite(price)),
scoped AS (SELECT zipcode, false AS market, date_trunc('month', "date") AS sold, price FROM s
           UNION ALL SELECT NULL, true, date_trunc('month', "date"), price FROM s),
span AS (SELECT min(sold) AS first, max(sold) AS last FROM scoped),
months AS (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month, first FROM span),
report AS (SELECT g.market, g.zipcode, m.month, count(*) FILTER (s.sold = m.month) AS n_sales,
                  CASE WHEN m.month >= m.first + INTERVAL 11 MONTH THEN median(s.price) END AS median_price
           FROM (SELECT DISTINCT market, zipcode FROM scoped) g CROSS JOIN months m
           LEFT JOIN scoped s ON s.market = g.market AND s.zipcode IS NOT DISTINCT FROM g.zipcode
                             AND s.sold BETWEEN m.month - INTERVAL 11 MONTH AND m.month
           GROUP BY g.market, g.zipcode, m.month, m.first)
SELECT zipcode, CAST(month AS DATE) AS month, n_sales, median_price,
       median_price / lag(median_price, 12) OVER (PARTITION BY market, zipcode ORDER BY month) - 1 AS yearly_change FROM report
"""

_SAID = """
said AS (SELECT id, "date", landed_at, CASE WHEN NOT withdrawn THEN {p: price, s: sqft_living, g: grade, z: zipcode} END AS content
         FROM sale_changes QUALIFY row_number() OVER (PARTITION BY id, "date", landed_at ORDER BY change_id DESC) = 1)"""
SALE_HISTORY_SQL = f"""
WITH {_SAID},
turns AS (SELECT * FROM said QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id, "date" ORDER BY landed_at))
SELECT id, "date", landed_at AS valid_from, valid_to, content.p AS price, content.s AS sqft_living, content.g AS grade, content.z AS zipcode
FROM (SELECT *, lead(landed_at) OVER (PARTITION BY id, "date" ORDER BY landed_at) AS valid_to FROM turns) t WHERE content IS NOT NULL
"""
SALES_RESTATEMENT_SQL = f"""
WITH {_SAID},
months AS (SELECT DISTINCT date_trunc('month', "date") AS sale_month FROM sale_changes),
span AS (SELECT max(date_trunc('month', landed_at)) + INTERVAL 1 MONTH AS last FROM sale_changes),
grid AS (SELECT sale_month, unnest(generate_series(sale_month + INTERVAL 1 MONTH, last, INTERVAL 1 MONTH)) AS known_at FROM months, span),
standing AS (SELECT g.sale_month, g.known_at, arg_max(s.content, s.landed_at) AS content, max(s.landed_at) AS at, s.id, s."date"
             FROM grid g JOIN said s ON date_trunc('month', s."date") = g.sale_month AND s.landed_at < g.known_at
             GROUP BY g.sale_month, g.known_at, s.id, s."date"),
stood AS (SELECT st.sale_month, st.known_at, s.content FROM standing st JOIN said s ON s.id = st.id AND s."date" = st."date" AND s.landed_at = st.at
          WHERE s.content IS NOT NULL)
SELECT CAST(g.sale_month AS DATE) AS sale_month, CAST(g.known_at AS DATE) AS known_at, count(s.sale_month) AS n_sales,
       coalesce(sum(s.content.p) FILTER (isfinite(s.content.p)), 0) AS total_price
FROM grid g LEFT JOIN stood s ON s.sale_month = g.sale_month AND s.known_at = g.known_at GROUP BY ALL
"""

LINKED_HOMES_SQL = """
WITH RECURSIVE r AS (SELECT id, lower(regexp_replace(house_number, '[^A-Za-z0-9]', '', 'g')) AS number,
                            lower(regexp_replace(street, '[^A-Za-z0-9]', '', 'g')) AS street, lat, long FROM home_register
                     WHERE isfinite(lat) AND isfinite(long)),
links AS (SELECT a.id AS a, b.id AS b FROM r a JOIN r b ON a.number = b.number AND a.number <> '' AND a.street <> '' AND b.street <> ''
          AND levenshtein(a.street, b.street) <= 2 AND round(2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2)))) <= 150),
reached AS (SELECT id AS a, id AS b FROM home_register UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
homes AS (SELECT a AS id, min(b) AS home_id FROM reached GROUP BY a)
SELECT id, home_id, count(*) OVER (PARTITION BY home_id) AS n_ids FROM homes
"""
