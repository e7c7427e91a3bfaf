"""DuckDB SQL equivalents of ``queries.follow_ups``."""

from repeatscan.queries.detection_sql import REPEATS_ALL_DATES
from repeatscan.queries.history_sql import STATUSES
from repeatscan.queries.shared_sql import (
    MICROS_PER_DAY,
    TEST_ENTRIES,
    NAMED_REQUESTS,
    TIMELINE,
)

_REQUESTS_WITH_EPISODE_ID = f"""
SELECT *, first(id) OVER (
    PARTITION BY first_key, last_key, dob, product_id, episode_no ORDER BY micros, id
) AS episode_id
FROM (
    SELECT *, count(*) FILTER (NOT is_follow_up) OVER (
        PARTITION BY first_key, last_key, dob, product_id ORDER BY micros, id
    ) AS episode_no
    FROM ({TIMELINE})
)
"""

_COUNT_AGGREGATES = (
    "count(*) AS request_count, count(*) FILTER (is_follow_up) AS follow_up_count"
)

REPEAT_EPISODES = f"""
SELECT episode_id, product_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS request_count, count(DISTINCT facility_id) AS facility_count
FROM ({_REQUESTS_WITH_EPISODE_ID}) GROUP BY ALL HAVING count(*) >= 2
"""

DOUBLE_CONVERTED_EPISODES = f"""
SELECT episode_id, kept_request_id, count(DISTINCT r.id) AS converted_count,
       count(DISTINCT (r.id, o.id)) FILTER (is_extra) AS extra_orders,
       count(DISTINCT (r.id, k.id)) FILTER (is_extra AND k.id IS NOT NULL) AS extra_kits,
       count(s.kit_id) FILTER (is_extra) AS extra_samples
FROM (
    SELECT *, first(id) OVER (PARTITION BY episode_id ORDER BY micros, id) AS kept_request_id,
           id <> kept_request_id AS is_extra
    FROM ({_REQUESTS_WITH_EPISODE_ID}) WHERE uuid IN (SELECT request_uuid FROM lab_orders)
) r
JOIN lab_orders o ON o.request_uuid = r.uuid
LEFT JOIN kits k ON k.order_id = o.id
LEFT JOIN samples s ON s.kit_id = k.id
GROUP BY ALL HAVING converted_count >= 2
"""

_CHANGED_FIELDS = ", ".join(
    f"if(t.{field} IS DISTINCT FROM p.{field}, '{field}', NULL)"
    for field in "first_name last_name facility_id requisition_number barcode order_flow".split()
)

FOLLOW_UP_DIFFERENCES = f"""
SELECT t.id AS request_id, previous_id, gap // 1000000 AS gap_seconds,
       concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM ({TIMELINE}) t JOIN requests p ON p.id = previous_id WHERE is_follow_up
"""

STATUS_AT_FOLLOW_UP = f"""
SELECT t.id AS request_id, previous_id, status AS previous_status, patched_at AS status_at
FROM ({TIMELINE}) t
LEFT JOIN ({STATUSES}) s ON s.request_id = previous_id AND patched_at <= t.created_at
WHERE is_follow_up
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY patched_at DESC, patch_id DESC) = 1
"""

FACILITY_REPEAT_RATES = f"""
SELECT t.facility_id, month_start, f.name AS facility_name, {_COUNT_AGGREGATES},
       count(*) FILTER (is_follow_up AND p.facility_id <> t.facility_id) AS cross_facility_count,
       follow_up_count / request_count AS follow_up_rate
FROM ({TIMELINE}) t
LEFT JOIN requests p ON p.id = previous_id
LEFT JOIN facilities f ON f.id = t.facility_id
WHERE t.facility_id IS NOT NULL GROUP BY t.facility_id, month_start, f.name
"""

VENDOR_REPEAT_RATES = f"""
SELECT vendor_name, count(DISTINCT facility_id) AS facility_count, {_COUNT_AGGREGATES},
       follow_up_count / request_count AS follow_up_rate
FROM ({TIMELINE})
JOIN (
    SELECT DISTINCT facility_id, name AS vendor_name
    FROM facility_vendors JOIN emr_vendors ON id = vendor_id WHERE name IS NOT NULL
) USING (facility_id)
WHERE lower(order_flow) = 'emr' GROUP BY vendor_name
"""

REPEAT_TREND_TOTALS = f"""
SELECT CASE grouping(week_start, product_id, order_flow)
           WHEN 0 THEN 'flow' WHEN 1 THEN 'product' WHEN 3 THEN 'week' ELSE 'all' END AS level,
       week_start, product_id, order_flow, {_COUNT_AGGREGATES},
       count(DISTINCT (first_key, last_key, dob)) FILTER (is_follow_up) AS repeat_person_count
FROM (SELECT *, date_trunc('week', created_date)::DATE AS week_start FROM ({TIMELINE}))
GROUP BY ROLLUP (week_start, product_id, order_flow) HAVING count(*) > 0
"""

TOP_REPEAT_CREATORS = f"""
SELECT month_start,
       (row_number() OVER (
           PARTITION BY month_start ORDER BY follow_up_count DESC, user_id
       ))::INTEGER AS creator_rank,
       user_id, email, request_count, follow_up_count
FROM (
    SELECT month_start, created_by_id AS user_id, {_COUNT_AGGREGATES}
    FROM ({TIMELINE}) t
    JOIN (FROM patches QUALIFY id = min(id) OVER (PARTITION BY request_id)) ON request_id = t.id
    WHERE created_by_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN users ON users.id = user_id
WHERE follow_up_count > 0 QUALIFY creator_rank <= 20
"""

REPEAT_GAP_HISTOGRAM = f"""
SELECT product_id, gap_days, count(*) AS pair_count, max(share) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY product_id ORDER BY gap_days) AS share
    FROM ({TIMELINE}) WHERE product_id IS NOT NULL AND previous_id IS NOT NULL
)
GROUP BY ALL
"""

FACILITY_REPEAT_SPIKES = f"""
WITH days AS (
    SELECT facility_id, created_date AS spike_date, count(*) AS follow_up_count
    FROM ({TIMELINE}) WHERE is_follow_up AND facility_id IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(p.follow_up_count), 0)::BIGINT AS prior_count
FROM days d
LEFT JOIN days p ON p.facility_id = d.facility_id AND d.spike_date - p.spike_date BETWEEN 1 AND 28
WHERE d.spike_date - (SELECT min(created_date) FROM ({NAMED_REQUESTS})) >= 28 AND d.follow_up_count >= 5
GROUP BY d.facility_id, d.spike_date, d.follow_up_count
HAVING 7 * d.follow_up_count > prior_count
"""

REPEATED_TESTS = f"""
WITH listed AS MATERIALIZED ({REPEATS_ALL_DATES})
SELECT t.request_id, test, previous_id, ((gap + {MICROS_PER_DAY // 2}) // {MICROS_PER_DAY})::INTEGER AS gap_days,
       same_product, a.request_id IS NOT NULL AND b.request_id IS NOT NULL AS reported
FROM (
    SELECT *, lag(id) OVER w AS previous_id, micros - lag(micros) OVER w AS gap,
           product_id IS NOT DISTINCT FROM lag(product_id) OVER w AS same_product
    FROM ({NAMED_REQUESTS})
    JOIN (SELECT DISTINCT request_id, test FROM ({TEST_ENTRIES}) WHERE test IS NOT NULL)
      ON request_id = id
    WINDOW w AS (PARTITION BY first_key, last_key, dob, test ORDER BY micros, id)
) t
LEFT JOIN listed a ON a.request_id = t.request_id AND a.report_date = created_date
LEFT JOIN listed b ON b.request_id = previous_id AND b.report_date = created_date
WHERE gap < 30.5 * {MICROS_PER_DAY}
"""
