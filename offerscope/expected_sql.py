"""Expected results as SQL (DuckDB dialect): what each query returns, used by the tests.

Each text reads the source tables ``offer_snapshots``, ``offer_responses``
and ``collector_log`` registered as views (session time zone UTC) and
returns the same rows and columns as the Spark job of the same name.
"""

# Distinct history lines of sided files, with side and collector.
LINES = """
lines AS (
  SELECT * FROM (
    SELECT DISTINCT ON (source_file, line_no) *,
      CASE WHEN source_file LIKE '%-asks.csv' THEN 'ask'
           WHEN source_file LIKE '%-bids.csv' THEN 'bid' END AS side,
      split_part(source_file, '/', 1) AS collector
    FROM offer_snapshots
  ) WHERE side IS NOT NULL
)"""

# Clean rows: standard sizes, minute ts, first row per side, minute and listing.
CLEAN = LINES + """,
clean AS (
  SELECT * EXCLUDE (rn), dph_total / num_gpus AS price_per_gpu FROM (
    SELECT *, date_trunc('minute', timestamp) AS ts,
      row_number() OVER (PARTITION BY side, date_trunc('minute', timestamp), machine_id, num_gpus
                         ORDER BY timestamp, line_no, source_file) AS rn
    FROM lines WHERE num_gpus IN (1, 2, 4, 8) AND timestamp IS NOT NULL
  ) WHERE rn = 1
)"""

# 1-GPU matched pairs.
PAIRS = CLEAN + """,
pairs AS (
  SELECT a.ts, a.machine_id, a.num_gpus,
    a.dph_total AS dph_total_ask, b.dph_total AS dph_total_bid,
    a.dph_total - b.dph_total AS spread
  FROM clean a JOIN clean b
    ON a.ts = b.ts AND a.machine_id IS NOT DISTINCT FROM b.machine_id AND a.num_gpus = b.num_gpus
  WHERE a.side = 'ask' AND b.side = 'bid' AND a.num_gpus = 1
)"""

PRESENCE = LINES + """,
presence AS (
  SELECT l.side, l.collector, l.machine_id, l.num_gpus,
    count(DISTINCT l.timestamp) AS presence, any_value(b.batches) AS batches,
    count(DISTINCT l.timestamp) / any_value(b.batches) AS share
  FROM lines l JOIN (
    SELECT side, collector, count(DISTINCT timestamp) AS batches FROM lines
    WHERE timestamp IS NOT NULL GROUP BY 1, 2) b USING (side, collector)
  WHERE l.timestamp IS NOT NULL AND l.machine_id IS NOT NULL AND l.num_gpus IS NOT NULL
  GROUP BY 1, 2, 3, 4
)"""

PRICE_PERCENTILES = "WITH " + CLEAN + """
SELECT side, ts, q[1] AS p1, q[2] AS p5, q[3] AS p10, q[4] AS p25, q[5] AS p50, q[6] AS p75, q[7] AS p95
FROM (SELECT side, ts, quantile_cont(dph_total, [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.95]) AS q
      FROM clean WHERE num_gpus = 1 GROUP BY 1, 2)
"""

ASK_SUPPLY = "WITH " + CLEAN + """
SELECT ts, count(*) AS offers FROM clean WHERE num_gpus = 1 AND side = 'ask' GROUP BY ts
"""

UNIT_PRICE_SERIES = "WITH " + CLEAN + """
SELECT side, num_gpus, ts, median(price_per_gpu) AS median_price_per_gpu
FROM clean WHERE num_gpus IN (SELECT num_gpus FROM clean WHERE side = 'ask')
GROUP BY 1, 2, 3
"""

PERCENTILE_LADDER = "WITH " + CLEAN + """,
q AS (
  SELECT quantile_cont(dph_total, [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.95]) FILTER (WHERE side = 'ask') AS a,
         quantile_cont(dph_total, [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.95]) FILTER (WHERE side = 'bid') AS b
  FROM clean WHERE num_gpus = 1
)
SELECT p.percentile, a[p.i] AS ask, b[p.i] AS bid, a[p.i] - b[p.i] AS gap
FROM q, (VALUES (1, 1), (2, 5), (3, 10), (4, 25), (5, 50), (6, 75), (7, 95)) AS p(i, percentile)
"""

PRICE_RANGE = "WITH " + LINES + """,
s AS (SELECT side, min(dph_total) AS min_price, median(dph_total) AS median_price, max(dph_total) AS max_price
      FROM lines WHERE num_gpus = 1 GROUP BY side)
SELECT side, min_price, median_price, max_price,
  CASE WHEN (SELECT median_price FROM s WHERE side = 'bid') <> 0 THEN
    ((SELECT median_price FROM s WHERE side = 'ask') / (SELECT median_price FROM s WHERE side = 'bid') - 1) * 100
  END AS premium_pct
FROM s
"""

BUNDLE_COMPARISON = "WITH " + CLEAN + """,
t AS (
  SELECT num_gpus,
    count(DISTINCT struct_pack(i := id)) FILTER (WHERE side = 'ask') AS offers,
    median(price_per_gpu) FILTER (WHERE side = 'ask') AS ask_median,
    median(price_per_gpu) FILTER (WHERE side = 'bid') AS bid_median
  FROM clean WHERE num_gpus IN (SELECT num_gpus FROM clean WHERE side = 'ask') GROUP BY num_gpus
), base AS (SELECT ask_median AS ab, bid_median AS bb FROM t WHERE num_gpus = 1)
SELECT num_gpus, offers, ask_median, bid_median,
  CASE WHEN (SELECT ab FROM base) <> 0 THEN (ask_median - (SELECT ab FROM base)) / (SELECT ab FROM base) * 100 END AS ask_delta_pct,
  CASE WHEN (SELECT bb FROM base) <> 0 THEN (bid_median - (SELECT bb FROM base)) / (SELECT bb FROM base) * 100 END AS bid_delta_pct
FROM t
"""

WITH_PRICE_BAND = "WITH " + CLEAN + """
SELECT source_file, line_no, side, ts, num_gpus, dph_total,
  CASE WHEN dph_total < 0.40 THEN 'cheap' WHEN dph_total < 0.70 THEN 'mid'
       WHEN dph_total >= 0.70 THEN 'expensive' END AS band
FROM clean
"""

BAND_SHARE_SERIES = "WITH " + CLEAN + """
SELECT side, ts,
  count(*) FILTER (WHERE dph_total < 0.40) AS cheap,
  count(*) FILTER (WHERE dph_total >= 0.40 AND dph_total < 0.70) AS mid,
  count(*) FILTER (WHERE dph_total >= 0.70) AS expensive,
  count(*) FILTER (WHERE dph_total IS NULL) AS unpriced
FROM clean WHERE num_gpus = 1 GROUP BY 1, 2
"""

DAILY_PRICE_SUMMARY = "WITH " + CLEAN + """
SELECT side, CAST(ts AS DATE) AS day, num_gpus, count(*) AS rows, count(DISTINCT machine_id) AS machines,
  quantile_cont(price_per_gpu, 0.25) AS p25, quantile_cont(price_per_gpu, 0.5) AS p50,
  quantile_cont(price_per_gpu, 0.75) AS p75
FROM clean GROUP BY 1, 2, 3
"""

SEGMENT_PRICES_LOCATION = "WITH " + CLEAN + """
SELECT side, geolocation, count(*) AS offers, count(DISTINCT machine_id) AS machines,
  median(dph_total) AS median_price
FROM clean WHERE num_gpus = 1 GROUP BY 1, 2
"""

SEGMENT_PRICES_RELIABILITY = "WITH " + CLEAN + """
SELECT side, tier, count(*) AS offers, median(dph_total) AS median_price FROM (
  SELECT *, CASE WHEN reliability2 < 0.95 THEN 'below_0.95' WHEN reliability2 < 0.99 THEN '0.95_to_0.99'
                 WHEN reliability2 >= 0.99 THEN '0.99_and_above' END AS tier
  FROM clean WHERE num_gpus = 1) GROUP BY 1, 2
"""

MARKET_DEPTH = "WITH " + CLEAN + """
SELECT side, ts, dph_total, offers_at_price,
  sum(offers_at_price) OVER (PARTITION BY side, ts ORDER BY dph_total) AS cumulative_offers
FROM (SELECT side, ts, dph_total, count(*) AS offers_at_price FROM clean
      WHERE num_gpus = 1 AND dph_total IS NOT NULL GROUP BY 1, 2, 3)
"""

SPREAD_PERCENTILES = "WITH " + PAIRS + """
SELECT ts, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90
FROM (SELECT ts, quantile_cont(spread, [0.10, 0.25, 0.50, 0.75, 0.90]) AS q FROM pairs GROUP BY ts)
"""

MATCH_COVERAGE = "WITH " + PAIRS + """
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS batches, count(*) AS matched_pairs FROM pairs
"""

SPREAD_SUMMARY = "WITH " + PAIRS + """
SELECT median(spread) AS median_spread, avg(spread) AS mean_spread FROM pairs
"""

WITH_PREMIUM = "WITH " + PAIRS + """
SELECT ts, machine_id, spread AS premium,
  CASE WHEN dph_total_bid <> 0 THEN (dph_total_ask / dph_total_bid - 1) * 100 END AS premium_pct
FROM pairs
"""

WITH_SPREAD_REGIME = "WITH " + PAIRS + """
SELECT ts, machine_id, spread,
  CASE WHEN spread > 0 THEN 'positive' WHEN spread = 0 THEN 'zero' WHEN spread < 0 THEN 'negative' END AS regime
FROM pairs
"""

PREMIUM_PCT_SERIES = "WITH " + PAIRS + """
SELECT ts, count(*) AS pairs,
  median(CASE WHEN dph_total_bid <> 0 THEN (dph_total_ask / dph_total_bid - 1) * 100 END) AS median_premium_pct
FROM pairs GROUP BY ts
"""

NEGATIVE_SPREAD_LISTINGS = "WITH " + PAIRS + """
SELECT machine_id, count(*) AS pairs, count(*) FILTER (WHERE spread < 0) AS negative_pairs,
  (count(*) FILTER (WHERE spread < 0)) / count(*) AS negative_share, min(spread) AS min_spread
FROM pairs WHERE machine_id IS NOT NULL GROUP BY machine_id HAVING count(*) FILTER (WHERE spread < 0) > 0
"""

HOURLY_SPREAD_PROFILE = "WITH " + PAIRS + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS pairs, median(spread) AS median_spread,
  avg(spread) AS mean_spread
FROM pairs GROUP BY 1
"""

SPREAD_BY_LOCATION = "WITH " + CLEAN + """,
p AS (
  SELECT a.geolocation, a.dph_total - b.dph_total AS spread
  FROM clean a JOIN clean b
    ON a.ts = b.ts AND a.machine_id IS NOT DISTINCT FROM b.machine_id AND a.num_gpus = b.num_gpus
  WHERE a.side = 'ask' AND b.side = 'bid' AND a.num_gpus = 1
)
SELECT geolocation, count(*) AS pairs, median(spread) AS median_spread, avg(spread) AS mean_spread
FROM p GROUP BY 1
"""

SPREAD_BY_RELIABILITY = "WITH " + CLEAN + """,
p AS (
  SELECT CASE WHEN a.reliability2 < 0.95 THEN 'below_0.95' WHEN a.reliability2 < 0.99 THEN '0.95_to_0.99'
              WHEN a.reliability2 >= 0.99 THEN '0.99_and_above' END AS tier,
    a.dph_total - b.dph_total AS spread
  FROM clean a JOIN clean b
    ON a.ts = b.ts AND a.machine_id IS NOT DISTINCT FROM b.machine_id AND a.num_gpus = b.num_gpus
  WHERE a.side = 'ask' AND b.side = 'bid' AND a.num_gpus = 1
)
SELECT tier, count(*) AS pairs, median(spread) AS median_spread, avg(spread) AS mean_spread
FROM p GROUP BY 1
"""

SPREAD_BY_BUNDLE_SIZE = "WITH " + CLEAN + """,
p AS (
  SELECT a.num_gpus, a.dph_total - b.dph_total AS spread
  FROM clean a JOIN clean b
    ON a.ts = b.ts AND a.machine_id IS NOT DISTINCT FROM b.machine_id AND a.num_gpus = b.num_gpus
  WHERE a.side = 'ask' AND b.side = 'bid'
)
SELECT num_gpus, count(*) AS pairs, median(spread) AS median_spread,
  median(spread / num_gpus) AS median_spread_per_gpu
FROM p GROUP BY 1
"""

ENTITY_CARDINALITY = "WITH " + LINES + """
SELECT side, count(DISTINCT id) AS offers, count(DISTINCT machine_id) AS machines, count(DISTINCT host_id) AS hosts
FROM lines GROUP BY side
"""

BUNDLE_DISTRIBUTION = "WITH " + LINES + """
SELECT side, num_gpus, count(DISTINCT id) AS offers FROM lines WHERE num_gpus IN (1, 2, 4, 8) GROUP BY 1, 2
"""

HARDWARE_RANGES = "WITH " + LINES + """
SELECT side, min(cpu_cores) AS min_cpu_cores, max(cpu_cores) AS max_cpu_cores,
  min(cpu_ram) AS min_cpu_ram, max(cpu_ram) AS max_cpu_ram,
  min(inet_up) AS min_inet_up, max(inet_up) AS max_inet_up,
  min(inet_down) AS min_inet_down, max(inet_down) AS max_inet_down,
  min(reliability2) AS min_reliability2, max(reliability2) AS max_reliability2
FROM lines GROUP BY side
"""

BATCH_SIZES = "WITH " + LINES + """
SELECT collector, side, timestamp, count(*) AS rows FROM lines WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

VOLUME_PROFILE = "WITH " + LINES + """
SELECT side, count(DISTINCT (collector, timestamp)) AS batches, min(timestamp) AS first_timestamp,
  max(timestamp) AS last_timestamp, count(*) AS rows, count(*) / count(DISTINCT (collector, timestamp)) AS mean_rows
FROM lines WHERE timestamp IS NOT NULL GROUP BY side
"""

TRUNCATED_BATCHES = "WITH " + LINES + """
SELECT collector, side, timestamp, count(*) AS rows FROM lines WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 512
"""

DOUBLE_POLL_MINUTES = "WITH " + LINES + """,
b AS (SELECT collector, side, timestamp, date_trunc('minute', timestamp) AS minute, count(*) AS n
      FROM lines WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT collector, side, minute, count(*) AS batches, min(timestamp) AS first_batch,
  sum(n) - arg_min(n, timestamp) AS rows
FROM b GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

MISSED_POLLS = "WITH " + LINES + """,
t AS (SELECT collector, side, time_bucket(INTERVAL 5 MINUTES, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS iv
      FROM lines WHERE timestamp IS NOT NULL),
span AS (SELECT collector, min(iv) AS lo, max(iv) AS hi FROM t GROUP BY 1),
grid AS (SELECT collector, s.side, unnest(generate_series(lo, hi, INTERVAL 5 MINUTES)) AS interval_start
         FROM span, (VALUES ('ask'), ('bid')) AS s(side))
SELECT g.collector, g.side, g.interval_start FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.collector = g.collector AND t.side = g.side AND t.iv = g.interval_start)
"""

ID_STABILITY = "WITH " + LINES + """
SELECT side, count(*) AS listings, count(*) FILTER (WHERE ids = 1) AS single_id_listings,
  count(*) FILTER (WHERE ids >= 2) AS multi_id_listings
FROM (SELECT side, machine_id, num_gpus, count(DISTINCT id) AS ids FROM lines
      WHERE machine_id IS NOT NULL AND num_gpus IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY side
"""

LISTING_PRESENCE = "WITH " + PRESENCE + """
SELECT * FROM presence
"""

CHURN_SUMMARY = "WITH " + PRESENCE + """
SELECT side, count(*) AS listings, median(presence) AS median_presence,
  count(*) FILTER (WHERE presence >= 70) AS high_listings, count(*) FILTER (WHERE presence < 10) AS low_listings
FROM presence GROUP BY side
"""

HIGH_AVAILABILITY = "WITH " + PRESENCE + """
SELECT l.source_file, l.line_no, l.side, l.collector, l.machine_id, l.num_gpus, l.timestamp, l.dph_total
FROM lines l JOIN presence p USING (side, collector, machine_id, num_gpus)
WHERE p.share >= 0.5 AND l.timestamp IS NOT NULL
"""

HIGH_AVAILABILITY_SPREAD = "WITH " + PAIRS + """, """ + PRESENCE.replace(LINES + ",", "", 1) + """
SELECT ts, q[1] AS p10, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p90
FROM (SELECT ts, quantile_cont(spread, [0.10, 0.25, 0.50, 0.75, 0.90]) AS q FROM pairs
      WHERE machine_id IN (SELECT machine_id FROM presence WHERE side = 'ask' AND num_gpus = 1 AND share >= 0.5)
      GROUP BY ts)
"""

HOST_CONCENTRATION = "WITH " + CLEAN + """,
h AS (SELECT host_id, count(*) AS rows, count(DISTINCT (machine_id, num_gpus)) FILTER (WHERE machine_id IS NOT NULL) AS listings
      FROM clean WHERE side = 'ask' GROUP BY host_id)
SELECT host_id, rows, listings, rows / (SELECT count(*) FROM clean WHERE side = 'ask') AS share,
  CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
FROM h
"""

PRICE_MOVERS = "WITH " + CLEAN + """,
p AS (SELECT side, machine_id, num_gpus, ts, dph_total,
        lag(dph_total) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS prev
      FROM clean WHERE machine_id IS NOT NULL AND dph_total IS NOT NULL)
SELECT side, machine_id, num_gpus, count(*) AS observations,
  count(*) FILTER (WHERE prev IS NOT NULL AND dph_total <> prev) AS changes,
  arg_min(dph_total, ts) AS first_price, arg_max(dph_total, ts) AS last_price,
  CASE WHEN arg_min(dph_total, ts) <> 0 THEN (arg_max(dph_total, ts) / arg_min(dph_total, ts) - 1) * 100 END AS pct_change
FROM p GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE prev IS NOT NULL AND dph_total <> prev) > 0
"""

LISTING_LIFETIMES = "WITH " + CLEAN + """,
r AS (
  SELECT side, machine_id, num_gpus, ts, id,
    last_value(id IGNORE NULLS) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_id
  FROM clean WHERE machine_id IS NOT NULL AND num_gpus IS NOT NULL
),
g AS (
  SELECT side, machine_id, num_gpus, min(ts) AS first_seen, max(ts) AS last_seen,
    date_diff('second', min(ts), max(ts)) AS seconds, count(*) AS sightings,
    count(DISTINCT id) AS distinct_ids, count(*) FILTER (WHERE id <> prev_id) AS id_changes
  FROM r GROUP BY 1, 2, 3
)
SELECT side, machine_id, num_gpus, first_seen, last_seen, seconds / 3600.0 AS lifetime_hours,
  sightings, distinct_ids, id_changes,
  CASE WHEN seconds > 0 THEN id_changes / (seconds / 86400.0) END AS id_changes_per_day
FROM g
"""

OFFER_ID_TIMELINE = "WITH " + CLEAN + """,
r AS (SELECT side, machine_id, num_gpus, ts, id,
        lag(id) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS previous_id,
        row_number() OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS n,
        min(ts) OVER (PARTITION BY side, machine_id, num_gpus, id) AS first_ts
      FROM clean WHERE machine_id IS NOT NULL AND id IS NOT NULL)
SELECT side, machine_id, num_gpus, ts, id, previous_id,
  CASE WHEN n = 1 THEN 'first' WHEN first_ts < ts THEN 'returned' ELSE 'changed' END AS event
FROM r WHERE n = 1 OR id <> previous_id
"""

LISTING_SESSIONS = "WITH " + LINES + """,
b AS (SELECT side, collector, timestamp, row_number() OVER (PARTITION BY side, collector ORDER BY timestamp) AS k
      FROM (SELECT DISTINCT side, collector, timestamp FROM lines WHERE timestamp IS NOT NULL)),
s AS (SELECT DISTINCT side, collector, machine_id, num_gpus, timestamp FROM lines
      WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL AND num_gpus IS NOT NULL),
r AS (SELECT s.*, b.k - row_number() OVER (PARTITION BY s.side, s.collector, s.machine_id, s.num_gpus ORDER BY b.k) AS g
      FROM s JOIN b USING (side, collector, timestamp))
SELECT side, collector, machine_id, num_gpus, min(timestamp) AS session_start, max(timestamp) AS session_end,
  count(*) AS batches
FROM r GROUP BY side, collector, machine_id, num_gpus, g
"""

LISTING_STATE_UPSERT = "WITH " + CLEAN + """
SELECT side, machine_id, num_gpus, first_seen, last_seen, sightings,
  l.i AS last_id, l.p AS last_dph_total, l.h AS last_host_id
FROM (SELECT side, machine_id, num_gpus, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS sightings,
        arg_max({'i': id, 'p': dph_total, 'h': host_id}, (ts, timestamp, line_no)) AS l
      FROM clean WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3)
"""

LISTING_PRICE_SCD2 = "WITH " + CLEAN + """,
r AS (SELECT side, machine_id, num_gpus, ts, dph_total,
        lag(dph_total) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS prev,
        row_number() OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS n
      FROM clean WHERE machine_id IS NOT NULL),
v AS (SELECT * FROM r WHERE n = 1 OR dph_total IS DISTINCT FROM prev)
SELECT side, machine_id, num_gpus, ts AS valid_from,
  lead(ts) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) AS valid_to, dph_total,
  lead(ts) OVER (PARTITION BY side, machine_id, num_gpus ORDER BY ts) IS NULL AS is_current
FROM v
"""

SIDE_CLOCK_SKEW = "WITH " + LINES + """,
b AS (SELECT DISTINCT collector, side, timestamp FROM lines WHERE timestamp IS NOT NULL),
c AS (SELECT a.collector, a.timestamp AS ask_timestamp, x.timestamp AS bid_timestamp,
        row_number() OVER (PARTITION BY a.collector, a.timestamp
          ORDER BY abs(epoch_ms(x.timestamp) - epoch_ms(a.timestamp)), x.timestamp) AS n
      FROM b a LEFT JOIN b x ON x.collector = a.collector AND x.side = 'bid'
        AND abs(epoch_ms(x.timestamp) - epoch_ms(a.timestamp)) <= 1000
      WHERE a.side = 'ask')
SELECT collector, ask_timestamp, bid_timestamp,
  epoch_ms(bid_timestamp) - epoch_ms(ask_timestamp) AS skew_ms,
  CASE WHEN bid_timestamp IS NOT NULL THEN date_trunc('minute', bid_timestamp) = date_trunc('minute', ask_timestamp) END AS same_minute
FROM c WHERE n = 1
"""

HISTORY_FILE_AUDIT = """
WITH d AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, timestamp FROM offer_snapshots),
r AS (SELECT source_file, count(*) AS n FROM offer_snapshots GROUP BY 1),
f AS (SELECT *, CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
        max(timestamp) OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM d)
SELECT f.source_file,
  CASE WHEN f.source_file LIKE '%-asks.csv' THEN 'ask' WHEN f.source_file LIKE '%-bids.csv' THEN 'bid' END AS file_side,
  any_value(file_date) AS file_date, count(*) AS lines, any_value(r.n) - count(*) AS repeated_rows,
  count(DISTINCT timestamp) AS batches, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
  count(*) FILTER (WHERE CAST(timestamp AS DATE) <> file_date) AS other_date_lines,
  count(*) FILTER (WHERE timestamp < prev_max) AS late_lines
FROM f JOIN r USING (source_file) GROUP BY f.source_file
"""

VALIDATE_HISTORY = """
WITH d AS (SELECT DISTINCT ON (source_file, line_no) * FROM offer_snapshots)
SELECT source_file, line_no, problems, len(problems) = 0 AS valid FROM (
  SELECT source_file, line_no, list_sort(list_filter([
    CASE WHEN NOT (source_file LIKE '%-asks.csv' OR source_file LIKE '%-bids.csv') THEN 'no_side' END,
    CASE WHEN timestamp IS NULL THEN 'null_timestamp' END,
    CASE WHEN machine_id IS NULL OR num_gpus IS NULL THEN 'null_listing' END,
    CASE WHEN num_gpus NOT IN (1, 2, 4, 8) THEN 'nonstandard_size' END,
    CASE WHEN dph_total IS NULL THEN 'null_price' END,
    CASE WHEN dph_total <= 0 THEN 'bad_price' END,
    CASE WHEN reliability2 < 0 OR reliability2 > 1 THEN 'bad_reliability' END,
    CASE WHEN abs(CAST(timestamp AS DATE) - CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)) > 1
         THEN 'date_gap' END], lambda x: x IS NOT NULL)) AS problems
  FROM d)
"""

LOG_BATCH_RECONCILIATION = "WITH " + LINES + """,
lg AS (SELECT hostname AS collector, type AS side,
         time_bucket(INTERVAL 5 MINUTES, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS interval_start, sum(count) AS logged
       FROM collector_log WHERE msg = 'Fetched offers' AND type IS NOT NULL GROUP BY 1, 2, 3),
st AS (SELECT collector, side, time_bucket(INTERVAL 5 MINUTES, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS interval_start,
         count(*) AS stored FROM lines WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT collector, side, interval_start, CAST(coalesce(logged, 0) AS BIGINT) AS logged,
  CAST(coalesce(stored, 0) AS BIGINT) AS stored, coalesce(logged, 0) = coalesce(stored, 0) AS matches
FROM lg FULL OUTER JOIN st USING (collector, side, interval_start)
WHERE coalesce(logged, 0) <> 0 OR coalesce(stored, 0) <> 0
"""

COLLECTOR_ERROR_SUMMARY = """
SELECT hostname, CAST(time AS DATE) AS date,
  count(*) FILTER (WHERE msg = 'Fetched offers') AS fetched, count(*) FILTER (WHERE msg = 'No offers found') AS empty,
  count(*) FILTER (WHERE msg = 'Scrape failed') AS failed, count(*) FILTER (WHERE msg = 'Retrying request') AS retries,
  count(*) FILTER (WHERE msg = 'Starting scraper') AS restarts,
  CAST(coalesce(sum(count) FILTER (WHERE msg = 'Fetched offers'), 0) AS BIGINT) AS offers
FROM collector_log GROUP BY 1, 2
"""

PROCESS_RUNS = """
SELECT hostname, pid, min(time) AS first_time, max(time) AS last_time, bool_or(msg = 'Shutting down') AS shutdown,
  count(*) FILTER (WHERE msg IN ('Fetched offers', 'No offers found', 'Scrape failed')) AS requests,
  count(*) FILTER (WHERE msg = 'Scrape failed') AS failed
FROM collector_log GROUP BY 1, 2
"""

HEARTBEAT_INTERVALS = """
SELECT hostname, interval_start, ask_ok, bid_ok, ask_ok AND bid_ok AS heartbeat FROM (
  SELECT hostname, time_bucket(INTERVAL 5 MINUTES, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS interval_start,
    coalesce(bool_or(type = 'ask' AND msg <> 'Scrape failed'), false)
      AND NOT coalesce(bool_or(type = 'ask' AND msg = 'Scrape failed'), false) AS ask_ok,
    coalesce(bool_or(type = 'bid' AND msg <> 'Scrape failed'), false)
      AND NOT coalesce(bool_or(type = 'bid' AND msg = 'Scrape failed'), false) AS bid_ok
  FROM collector_log
  WHERE msg IN ('Fetched offers', 'No offers found', 'Scrape failed') AND type IN ('ask', 'bid')
  GROUP BY 1, 2)
"""

DEDUPE_LANDED_RESPONSES = """
SELECT request_id, any_value(side) AS side, any_value(fetched_at) AS fetched_at, any_value(landed_at) AS landed_at,
  any_value(body) AS body, count(*) AS deliveries
FROM offer_responses GROUP BY request_id
"""

LATE_RESPONSE_AUDIT = """
WITH r AS (SELECT DISTINCT request_id, side, fetched_at, landed_at FROM offer_responses)
SELECT request_id, side, fetched_at, landed_at,
  (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay_seconds,
  EXISTS (SELECT 1 FROM r o WHERE o.side = r.side AND o.fetched_at > r.fetched_at AND o.landed_at < r.landed_at) AS overtaken
FROM r
"""

MATCH_BY_OFFER_ID = "WITH " + CLEAN + """
SELECT a.ts, a.id, a.machine_id AS machine_id_ondemand, b.machine_id AS machine_id_spot,
  a.num_gpus AS num_gpus_ondemand, b.num_gpus AS num_gpus_spot,
  a.dph_total AS dph_total_ondemand, b.dph_total AS dph_total_spot, a.dph_total - b.dph_total AS spread
FROM clean a JOIN clean b ON a.ts = b.ts AND a.id IS NOT DISTINCT FROM b.id
WHERE a.side = 'ask' AND b.side = 'bid'
"""

# Landed requests, one per request_id, with outcome and element count.
REQUESTS = """
req AS (
  SELECT request_id, side, fetched_at, landed_at, j AS body,
    coalesce(json_type(j) = 'OBJECT', false) AS ok,
    coalesce(CASE WHEN json_type(j, '$.offers') = 'ARRAY' THEN json_array_length(j, '$.offers') END, 0) AS n
  FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
        FROM (SELECT DISTINCT ON (request_id) * FROM offer_responses))
)"""

# Offer elements of each distinct request's parsable body.
ELEMENTS = REQUESTS + """,
el AS (
  SELECT request_id, side, fetched_at, unnest(CAST(json_extract(body, '$.offers') AS JSON[])) AS o
  FROM req WHERE ok AND n > 0
),
offers AS (
  SELECT request_id, side, fetched_at,
    CASE WHEN json_type(o, '$.gpu_name') = 'VARCHAR' THEN json_extract_string(o, '$.gpu_name') END AS gpu_name,
    CASE WHEN json_type(o, '$.disk_space') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(o, '$.disk_space') AS DOUBLE) END AS disk_space,
    CASE WHEN json_type(o, '$.duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(o, '$.duration') AS DOUBLE) END AS duration,
    CASE WHEN json_type(o, '$.rentable') = 'BOOLEAN' THEN CAST(json_extract_string(o, '$.rentable') AS BOOLEAN) END AS rentable,
    CASE WHEN json_type(o, '$.verified') = 'BOOLEAN' THEN CAST(json_extract_string(o, '$.verified') AS BOOLEAN) END AS verified,
    CASE WHEN json_type(o, '$.reliability2') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(o, '$.reliability2') AS DOUBLE) END AS reliability2,
    CASE WHEN json_type(o, '$.resource_type') = 'VARCHAR' THEN json_extract_string(o, '$.resource_type') END AS resource_type,
    CASE WHEN json_type(o, '$.dph_total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(o, '$.dph_total') AS DOUBLE) END AS dph_total,
    CASE WHEN json_type(o, '$.num_gpus') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(o, '$.num_gpus') AS INTEGER) END AS num_gpus
  FROM el
)"""

RESPONSE_FAILURES = "WITH " + REQUESTS + """
SELECT request_id, side, fetched_at,
  CASE WHEN NOT ok THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS outcome,
  CAST(CASE WHEN ok THEN n ELSE 0 END AS INTEGER) AS offers
FROM req
"""

COLLECTION_HEALTH = "WITH " + REQUESTS + """,
r AS (SELECT *, time_bucket(INTERVAL 5 MINUTES, fetched_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS iv FROM req),
grid AS (SELECT unnest(generate_series(min(iv), max(iv), INTERVAL 5 MINUTES)) AS interval_start FROM r),
per AS (SELECT iv, count(*) FILTER (WHERE side = 'ask') AS a, count(*) FILTER (WHERE side = 'bid') AS b,
          coalesce(sum(n) FILTER (WHERE side = 'ask' AND ok), 0) AS ao,
          coalesce(sum(n) FILTER (WHERE side = 'bid' AND ok), 0) AS bo, bool_and(ok) AS all_ok
        FROM r GROUP BY iv)
SELECT g.interval_start, coalesce(a, 0) AS ask_requests, coalesce(b, 0) AS bid_requests,
  CAST(coalesce(ao, 0) AS BIGINT) AS ask_offers, CAST(coalesce(bo, 0) AS BIGINT) AS bid_offers,
  coalesce(a > 0 AND b > 0 AND all_ok, false) AS healthy
FROM grid g LEFT JOIN per ON per.iv = g.interval_start
"""

FILTER_REJECTIONS = "WITH " + ELEMENTS + """
SELECT side, criterion, offers, failing FROM (
  SELECT side, count(*) AS offers,
    count(*) FILTER (WHERE NOT coalesce(gpu_name IN ('RTX 5090'), false)) AS gpu_name,
    count(*) FILTER (WHERE NOT coalesce(disk_space >= 8, false)) AS disk_space,
    count(*) FILTER (WHERE NOT coalesce(duration >= 21600, false)) AS duration,
    count(*) FILTER (WHERE NOT coalesce(rentable, false)) AS rentable,
    count(*) FILTER (WHERE NOT coalesce(verified, false)) AS verified,
    count(*) FILTER (WHERE NOT coalesce(reliability2 >= 0.9, false)) AS reliability2,
    count(*) FILTER (WHERE NOT coalesce(resource_type = 'gpu', false)) AS resource_type
  FROM offers GROUP BY side
) UNPIVOT (failing FOR criterion IN (gpu_name, disk_space, duration, rentable, verified, reliability2, resource_type))
"""

CATALOGUE_MODEL_MIX = "WITH " + ELEMENTS + """
SELECT side, gpu_name, date_trunc('hour', fetched_at) AS hour, count(*) AS offers,
  median(CASE WHEN num_gpus > 0 THEN dph_total / num_gpus END) AS median_price_per_gpu
FROM offers GROUP BY 1, 2, 3
"""

LOAD_CSV_HISTORY = "WITH " + LINES + """
SELECT side, CAST(timestamp AS DATE) AS date, source_file, line_no, timestamp, id, host_id, machine_id, dph_total,
  min_bid, num_gpus, gpu_ram, cpu_cores, cpu_ram, cpu_ghz, disk_space, disk_bw, inet_up, inet_down, geolocation,
  reliability2, pci_gen, pcie_bw
FROM lines
"""

CLEAN_OFFERS_TABLE = "WITH " + CLEAN + """
SELECT side, CAST(timestamp AS DATE) AS date, source_file, line_no, timestamp, id, host_id, machine_id, dph_total,
  min_bid, num_gpus, gpu_ram, cpu_cores, cpu_ram, cpu_ghz, disk_space, disk_bw, inet_up, inet_down, geolocation,
  reliability2, pci_gen, pcie_bw, ts, price_per_gpu
FROM clean
"""

MATCHED_PAIRS_TABLE = "WITH " + CLEAN + """
SELECT a.ts, a.machine_id, a.num_gpus,
  a.timestamp AS timestamp_ask, a.id AS id_ask, a.host_id AS host_id_ask, a.dph_total AS dph_total_ask,
  a.min_bid AS min_bid_ask, a.gpu_ram AS gpu_ram_ask, a.cpu_cores AS cpu_cores_ask, a.cpu_ram AS cpu_ram_ask,
  a.cpu_ghz AS cpu_ghz_ask, a.disk_space AS disk_space_ask, a.disk_bw AS disk_bw_ask, a.inet_up AS inet_up_ask,
  a.inet_down AS inet_down_ask, a.geolocation AS geolocation_ask, a.reliability2 AS reliability2_ask,
  a.pci_gen AS pci_gen_ask, a.pcie_bw AS pcie_bw_ask, a.price_per_gpu AS price_per_gpu_ask,
  b.timestamp AS timestamp_bid, b.id AS id_bid, b.host_id AS host_id_bid, b.dph_total AS dph_total_bid,
  b.min_bid AS min_bid_bid, b.gpu_ram AS gpu_ram_bid, b.cpu_cores AS cpu_cores_bid, b.cpu_ram AS cpu_ram_bid,
  b.cpu_ghz AS cpu_ghz_bid, b.disk_space AS disk_space_bid, b.disk_bw AS disk_bw_bid, b.inet_up AS inet_up_bid,
  b.inet_down AS inet_down_bid, b.geolocation AS geolocation_bid, b.reliability2 AS reliability2_bid,
  b.pci_gen AS pci_gen_bid, b.pcie_bw AS pcie_bw_bid, b.price_per_gpu AS price_per_gpu_bid,
  a.dph_total - b.dph_total AS spread
FROM clean a JOIN clean b
  ON a.ts = b.ts AND a.machine_id IS NOT DISTINCT FROM b.machine_id AND a.num_gpus = b.num_gpus
WHERE a.side = 'ask' AND b.side = 'bid' AND a.num_gpus = 1
"""


def _fixed(c: str, d: int) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN printf('%.{d}f', {c}) END"


def _shortest(c: str) -> str:
    return (f"CASE WHEN {c} = floor({c}) AND abs({c}) < 1e15 THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({c} AS VARCHAR) END")


_CSV_FIELDS = [
    "strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ')", "CAST(id AS VARCHAR)", "CAST(host_id AS VARCHAR)",
    "CAST(machine_id AS VARCHAR)", _fixed("dph_total", 4), _fixed("min_bid", 4), "CAST(num_gpus AS VARCHAR)",
    "CAST(gpu_ram AS VARCHAR)", _shortest("cpu_cores"), "CAST(cpu_ram AS VARCHAR)", _fixed("cpu_ghz", 2),
    _fixed("disk_space", 1), _fixed("disk_bw", 1), _fixed("inet_up", 1), _fixed("inet_down", 1),
    "CASE WHEN regexp_matches(geolocation, '[,\"\\r\\n]') THEN '\"' || replace(geolocation, '\"', '\"\"') || '\"' "
    "ELSE geolocation END",
    _fixed("reliability2", 4), _shortest("pci_gen"), _fixed("pcie_bw", 1),
]

EXPORT_HISTORY_CSV = "WITH " + LINES + """
SELECT source_file, line_no, CAST(timestamp AS DATE) AS date, side,
  concat_ws(',', """ + ", ".join(f"coalesce({f}, '')" for f in _CSV_FIELDS) + """) AS csv_line
FROM lines
"""

BUNDLE_PRICE_DISTRIBUTION = "WITH " + CLEAN + """
SELECT side, num_gpus, count(*) AS rows, min(price_per_gpu) AS min_price_per_gpu,
  quantile_cont(price_per_gpu, 0.25) AS p25, quantile_cont(price_per_gpu, 0.5) AS p50,
  quantile_cont(price_per_gpu, 0.75) AS p75, max(price_per_gpu) AS max_price_per_gpu
FROM clean GROUP BY 1, 2
"""

HOST_LIFETIMES = "WITH " + CLEAN + """
SELECT host_id, count(DISTINCT machine_id) AS machines,
  count(DISTINCT (machine_id, num_gpus)) FILTER (WHERE machine_id IS NOT NULL) AS listings,
  min(ts) AS first_ts, max(ts) AS last_ts, date_diff('minute', min(ts), max(ts)) AS lifetime_minutes
FROM clean WHERE host_id IS NOT NULL GROUP BY host_id
"""

MARKET_PRICE_INDEX = "WITH " + CLEAN + """,
p AS (SELECT side, machine_id, num_gpus, date_trunc('hour', ts) AS hour, arg_max(price_per_gpu, ts) AS price
      FROM clean WHERE machine_id IS NOT NULL AND dph_total > 0 GROUP BY ALL),
h AS (SELECT side, hour, count(*) AS listings, lag(hour) OVER (PARTITION BY side ORDER BY hour) AS before
      FROM p GROUP BY side, hour),
m AS (SELECT h.side, h.hour, any_value(h.listings) AS listings, count(o.price) AS matched, avg(ln(n.price / o.price)) AS move
      FROM h JOIN p n USING (side, hour)
      LEFT JOIN p o ON o.side = h.side AND o.hour = h.before AND o.machine_id = n.machine_id AND o.num_gpus = n.num_gpus
      GROUP BY h.side, h.hour)
SELECT side, hour, listings, matched,
  100 * exp(sum(coalesce(move, 0)) OVER (PARTITION BY side ORDER BY hour)) AS price_index
FROM m
"""

RENTAL_RATE_BY_PRICE = "WITH " + CLEAN + """,
r AS (SELECT CASE WHEN dph_total < 0.4 THEN 'cheap' WHEN dph_total < 0.7 THEN 'mid' WHEN dph_total >= 0.7 THEN 'expensive' END AS band,
        ts, id, lead(ts) OVER w AS next_ts, lead(id) OVER w AS next_id
      FROM clean WHERE side = 'ask' AND num_gpus = 1 AND machine_id IS NOT NULL AND id IS NOT NULL
      WINDOW w AS (PARTITION BY machine_id ORDER BY ts))
SELECT band, count(*) AS offers, count(*) FILTER (WHERE next_id <> id) AS rentals,
  count(*) FILTER (WHERE next_id <> id) / count(*) AS rental_rate,
  median(epoch(next_ts - ts) / 3600.0) FILTER (WHERE next_id <> id) AS median_hours
FROM r GROUP BY band
"""

SPOT_BID_BACKTEST = "WITH " + LINES + """,
b AS (SELECT collector, timestamp, lead(timestamp) OVER (PARTITION BY collector ORDER BY timestamp) AS next
      FROM (SELECT DISTINCT collector, timestamp FROM lines WHERE side = 'bid' AND timestamp IS NOT NULL)),
p AS (SELECT collector, timestamp, machine_id, min(dph_total) AS price FROM lines
      WHERE side = 'bid' AND num_gpus = 1 AND machine_id IS NOT NULL AND dph_total IS NOT NULL GROUP BY ALL),
n AS (SELECT p.*, b.next, q.price AS later FROM p JOIN b USING (collector, timestamp)
      LEFT JOIN p q ON q.collector = p.collector AND q.timestamp = b.next AND q.machine_id = p.machine_id)
SELECT CAST(c AS INTEGER) AS max_bid_cents, count(DISTINCT machine_id) AS machines, count(price) AS held, avg(price) AS mean_price,
  count(*) FILTER (WHERE later > CAST(c AS DOUBLE) / 100) AS outbid,
  count(*) FILTER (WHERE next IS NOT NULL AND later IS NULL) AS taken
FROM range(10, 101, 10) t(c) LEFT JOIN n ON price <= CAST(c AS DOUBLE) / 100 GROUP BY c
"""

UNDOMINATED_OFFERS = "WITH " + CLEAN + """,
o AS (SELECT source_file, line_no, ts, num_gpus, machine_id, id, dph_total, cpu_cores, cpu_ram, inet_up, inet_down, reliability2
      FROM clean WHERE side = 'ask' AND dph_total IS NOT NULL AND cpu_cores IS NOT NULL AND cpu_ram IS NOT NULL
        AND inet_up IS NOT NULL AND inet_down IS NOT NULL AND reliability2 IS NOT NULL)
SELECT * FROM o WHERE NOT EXISTS (
  SELECT 1 FROM o a WHERE a.ts = o.ts AND a.num_gpus = o.num_gpus AND a.dph_total <= o.dph_total
    AND a.cpu_cores >= o.cpu_cores AND a.cpu_ram >= o.cpu_ram AND a.inet_up >= o.inet_up
    AND a.inet_down >= o.inet_down AND a.reliability2 >= o.reliability2
    AND (a.dph_total, a.cpu_cores, a.cpu_ram, a.inet_up, a.inet_down, a.reliability2)
      <> (o.dph_total, o.cpu_cores, o.cpu_ram, o.inet_up, o.inet_down, o.reliability2))
"""

MARKET_UTILIZATION = "WITH " + CLEAN + """,
seen AS (SELECT *, lead(ts) OVER m AS next_ts, lead(id) OVER m AS next_id FROM clean
         WHERE side = 'ask' AND num_gpus = 1 AND machine_id IS NOT NULL AND id IS NOT NULL WINDOW m AS (PARTITION BY machine_id ORDER BY ts)),
minutes AS (SELECT date_trunc('hour', minute) AS hour, id <> next_id AS rented, coalesce(dph_total, 0) AS price
            FROM (SELECT *, unnest(range(ts, next_ts, INTERVAL 1 MINUTE)) AS minute FROM seen WHERE next_ts IS NOT NULL))
SELECT hour, count(*) FILTER (rented) / 60 AS rented_hours, count(*) FILTER (NOT rented) / 60 AS idle_hours,
       count(*) FILTER (rented) / count(*) AS utilization, coalesce(sum(price) FILTER (rented), 0) / 60 AS paid FROM minutes GROUP BY hour
"""

QUOTE_MARKET_RANK = "WITH " + CLEAN + """,
market AS (SELECT ts, num_gpus, price_per_gpu FROM clean WHERE side = 'ask' AND price_per_gpu IS NOT NULL),
quotes AS (SELECT quote_id, CASE WHEN q.dph_total > 0 AND q.num_gpus > 0 THEN q.dph_total / q.num_gpus END AS own, num_gpus,
                  (SELECT max(ts) FROM market m WHERE m.num_gpus = q.num_gpus AND m.ts <= q.listed_at) AS snapshot_ts FROM machine_quotes q)
SELECT quote_id, any_value(own) AS price_per_gpu, q.snapshot_ts, count(m.ts) AS offers,
       CASE WHEN any_value(own) IS NOT NULL THEN count(*) FILTER (m.price_per_gpu < own) END AS cheaper, median(m.price_per_gpu) AS market_median
FROM quotes q LEFT JOIN market m ON m.ts = q.snapshot_ts AND m.num_gpus = q.num_gpus GROUP BY quote_id, q.snapshot_ts
"""

BUNDLE_SIZES = "WITH " + CLEAN + """
SELECT DISTINCT num_gpus FROM clean WHERE side = 'ask'
"""

QUERIES: dict[str, str] = {
    "host_lifetimes": HOST_LIFETIMES,
    "market_price_index": MARKET_PRICE_INDEX,
    "rental_rate_by_price": RENTAL_RATE_BY_PRICE,
    "spot_bid_backtest": SPOT_BID_BACKTEST,
    "undominated_offers": UNDOMINATED_OFFERS,
    "price_percentiles": PRICE_PERCENTILES,
    "ask_supply": ASK_SUPPLY,
    "unit_price_series": UNIT_PRICE_SERIES,
    "percentile_ladder": PERCENTILE_LADDER,
    "price_range": PRICE_RANGE,
    "bundle_comparison": BUNDLE_COMPARISON,
    "with_price_band": WITH_PRICE_BAND,
    "band_share_series": BAND_SHARE_SERIES,
    "daily_price_summary": DAILY_PRICE_SUMMARY,
    "segment_prices_location": SEGMENT_PRICES_LOCATION,
    "segment_prices_reliability": SEGMENT_PRICES_RELIABILITY,
    "market_depth": MARKET_DEPTH,
    "spread_percentiles": SPREAD_PERCENTILES,
    "match_coverage": MATCH_COVERAGE,
    "spread_summary": SPREAD_SUMMARY,
    "with_premium": WITH_PREMIUM,
    "with_spread_regime": WITH_SPREAD_REGIME,
    "premium_pct_series": PREMIUM_PCT_SERIES,
    "negative_spread_listings": NEGATIVE_SPREAD_LISTINGS,
    "hourly_spread_profile": HOURLY_SPREAD_PROFILE,
    "spread_by_bundle_size": SPREAD_BY_BUNDLE_SIZE,
    "spread_by_location": SPREAD_BY_LOCATION,
    "spread_by_reliability": SPREAD_BY_RELIABILITY,
    "high_availability_spread": HIGH_AVAILABILITY_SPREAD,
    "match_by_offer_id": MATCH_BY_OFFER_ID,
    "entity_cardinality": ENTITY_CARDINALITY,
    "bundle_distribution": BUNDLE_DISTRIBUTION,
    "hardware_ranges": HARDWARE_RANGES,
    "batch_sizes": BATCH_SIZES,
    "volume_profile": VOLUME_PROFILE,
    "truncated_batches": TRUNCATED_BATCHES,
    "double_poll_minutes": DOUBLE_POLL_MINUTES,
    "missed_polls": MISSED_POLLS,
    "id_stability": ID_STABILITY,
    "listing_presence": LISTING_PRESENCE,
    "churn_summary": CHURN_SUMMARY,
    "high_availability": HIGH_AVAILABILITY,
    "host_concentration": HOST_CONCENTRATION,
    "price_movers": PRICE_MOVERS,
    "offer_id_timeline": OFFER_ID_TIMELINE,
    "listing_lifetimes": LISTING_LIFETIMES,
    "listing_sessions": LISTING_SESSIONS,
    "listing_state_upsert": LISTING_STATE_UPSERT,
    "listing_price_scd2": LISTING_PRICE_SCD2,
    "side_clock_skew": SIDE_CLOCK_SKEW,
    "history_file_audit": HISTORY_FILE_AUDIT,
    "validate_history": VALIDATE_HISTORY,
    "log_batch_reconciliation": LOG_BATCH_RECONCILIATION,
    "collector_error_summary": COLLECTOR_ERROR_SUMMARY,
    "process_runs": PROCESS_RUNS,
    "heartbeat_intervals": HEARTBEAT_INTERVALS,
    "dedupe_landed_responses": DEDUPE_LANDED_RESPONSES,
    "late_response_audit": LATE_RESPONSE_AUDIT,
    "response_failures": RESPONSE_FAILURES,
    "collection_health": COLLECTION_HEALTH,
    "filter_rejections": FILTER_REJECTIONS,
    "catalogue_model_mix": CATALOGUE_MODEL_MIX,
    "load_csv_history": LOAD_CSV_HISTORY,
    "compact_closed_days": LOAD_CSV_HISTORY,
    "clean_offers_table": CLEAN_OFFERS_TABLE,
    "matched_pairs_table": MATCHED_PAIRS_TABLE,
    "export_history_csv": EXPORT_HISTORY_CSV,
    "bundle_price_distribution": BUNDLE_PRICE_DISTRIBUTION,
    "market_utilization": MARKET_UTILIZATION,
    "quote_market_rank": QUOTE_MARKET_RANK,
    "bundle_sizes": BUNDLE_SIZES,
}
