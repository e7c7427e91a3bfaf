"""DuckDB SQL fragments shared by the reference queries.

The reference queries implement the rules literally and are not optimized for scale. They expect
each source table to be registered as a view with the same name.
"""

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_start(day: str) -> str:
    """Return SQL for the start of a UTC date in epoch microseconds."""
    return f"epoch_us(({day})::TIMESTAMP)"


def in_lookback(micros: str, report_date: str, lookback_days: int = 30) -> str:
    """Return a SQL predicate matching epoch microseconds in a report date's lookback window."""
    start = utc_start(f"{report_date} - {lookback_days}")
    end = utc_start(f"{report_date} + 1")
    return f"{micros} > {start} AND {micros} < {end}"


def dates_between(start_date: str, end_date: str) -> str:
    """Return a query that generates one ``report_date`` per day in an inclusive range."""
    days = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"SELECT unnest({days})::DATE AS report_date"


SINGLE_REPORT_DATE = "SELECT DATE '2024-01-31' AS report_date"
ALL_REPORT_DATES = (
    f"SELECT DISTINCT {utc_date('created_at')} AS report_date FROM requests"
)

IS_TRANSFER = "created_by_endpoint IS NOT DISTINCT FROM '/sales/transfer-kits/'"

NAMED_REQUESTS = f"""
SELECT *, lower(first_name) AS first_key, lower(last_name) AS last_key,
       epoch_us(created_at) AS micros, {utc_date('created_at')} AS created_date
FROM requests WHERE first_name <> '' AND last_name <> ''
"""

TIMELINE = f"""
SELECT *, coalesce(gap < 30.5 * {MICROS_PER_DAY}, false) AS is_follow_up,
       ((gap + {MICROS_PER_DAY // 2}) // {MICROS_PER_DAY})::INTEGER AS gap_days,
       date_trunc('month', created_date)::DATE AS month_start
FROM (
    SELECT *, lag(id) OVER w AS previous_id, micros - lag(micros) OVER w AS gap
    FROM ({NAMED_REQUESTS})
    WINDOW w AS (PARTITION BY first_key, last_key, dob, product_id ORDER BY micros, id)
)
"""

DOCUMENTS = (
    "SELECT *, (CASE WHEN json_valid(data) THEN data END)::JSON AS doc FROM patches"
)

TEST_ENTRIES = f"""
SELECT id AS patch_id, entry_no::INTEGER AS entry_no, request_id,
       json_extract_string(entry, '$.test_offering_name') AS test,
       json_extract_string(entry, '$.test_status') AS test_status
FROM (
    SELECT id, request_id, unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no
    FROM (
        SELECT *, json_extract(doc, '$.order_product.sub_products[*]') AS entries
        FROM ({DOCUMENTS})
    )
)
"""
