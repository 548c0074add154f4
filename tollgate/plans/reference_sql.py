"""Reference answers in plain SQL (DuckDB dialect) over the raw input tables.

Each constant states, independently of the DataFrame code, what one query
returns; the tests run it in DuckDB over the same Parquet tables (registered
as views under their table names) and compare.  They share the common table
expressions below, which spell out Bronze, the nine rules and Silver.
"""

from __future__ import annotations

from itertools import combinations

# Landed rows of both layouts, matched by name and cast to the contract types.
LANDED = """
landed AS (
  SELECT landed_file,
         CAST(VendorID AS BIGINT) AS VendorID,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(RatecodeID AS DOUBLE) AS RatecodeID,
         CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
         CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee
  FROM (SELECT landed_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
               trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
               congestion_surcharge, airport_fee FROM trip_records
        UNION ALL
        SELECT landed_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
               trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
               fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
               congestion_surcharge, Airport_fee FROM trip_records_legacy)
)"""

# Rows of listed files, the nine rule flags (true when bad), Bronze and Silver.
FLOW = (
    "WITH"
    + LANDED
    + """,
listed AS (
  SELECT l.*, m.file_name AS source_file, m.source_url
  FROM landed l JOIN landing_manifest m ON l.landed_file = m.file_name
),
flagged AS (
  SELECT *,
    VendorID IS NULL AS r1,
    tpep_pickup_datetime IS NULL AS r2,
    tpep_dropoff_datetime IS NULL AS r3,
    passenger_count IS NULL AS r4,
    coalesce(passenger_count < 0, false) AS r5,
    total_amount IS NULL AS r6,
    coalesce(total_amount < 0, false) AS r7,
    coalesce(tpep_dropoff_datetime <= tpep_pickup_datetime, false) AS r8,
    coalesce(tpep_pickup_datetime < TIMESTAMP '2023-01-01 00:00:00'
             OR tpep_pickup_datetime >= TIMESTAMP '2023-06-01 00:00:00', false) AS r9,
    CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
  FROM listed
),
bronze AS (
  SELECT *, NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9) AS approved,
    concat_ws('|',
      CASE WHEN r1 THEN 'vendor_id_null' END,
      CASE WHEN r2 THEN 'pickup_datetime_null' END,
      CASE WHEN r3 THEN 'dropoff_datetime_null' END,
      CASE WHEN r4 THEN 'passenger_count_null' END,
      CASE WHEN r5 THEN 'passenger_count_negative' END,
      CASE WHEN r6 THEN 'total_amount_null' END,
      CASE WHEN r7 THEN 'total_amount_negative' END,
      CASE WHEN r8 THEN 'dropoff_before_or_equal_pickup' END,
      CASE WHEN r9 THEN 'pickup_outside_expected_period' END) AS dq_reject_reason
  FROM flagged
),
silver AS (SELECT * FROM bronze WHERE approved),
rule_counts AS (
  SELECT 1 AS rule_order, 'vendor_id_null' AS quality_rule, count(*) FILTER (WHERE r1) AS invalid_records, count(*) AS total_records FROM bronze
  UNION ALL SELECT 2, 'pickup_datetime_null', count(*) FILTER (WHERE r2), count(*) FROM bronze
  UNION ALL SELECT 3, 'dropoff_datetime_null', count(*) FILTER (WHERE r3), count(*) FROM bronze
  UNION ALL SELECT 4, 'passenger_count_null', count(*) FILTER (WHERE r4), count(*) FROM bronze
  UNION ALL SELECT 5, 'passenger_count_negative', count(*) FILTER (WHERE r5), count(*) FROM bronze
  UNION ALL SELECT 6, 'total_amount_null', count(*) FILTER (WHERE r6), count(*) FROM bronze
  UNION ALL SELECT 7, 'total_amount_negative', count(*) FILTER (WHERE r7), count(*) FROM bronze
  UNION ALL SELECT 8, 'dropoff_before_or_equal_pickup', count(*) FILTER (WHERE r8), count(*) FROM bronze
  UNION ALL SELECT 9, 'pickup_outside_expected_period', count(*) FILTER (WHERE r9), count(*) FROM bronze
)
"""
)

BRONZE_COLUMNS_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount, "
    "source_file, source_url, 'ingest-0001' AS ingestion_run_id, "
    "TIMESTAMP '2023-06-02 00:00:00' AS ingestion_timestamp, pickup_year, pickup_month"
)
QUALITY_RUN_SQL = "'quality-0001' AS quality_run_id, TIMESTAMP '2023-06-02 01:00:00' AS quality_timestamp"

CONFORMED_ROWS_SQL = (
    "WITH" + LANDED + """
SELECT landed_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount
FROM landed
"""
)

VALIDATED_ROWS_SQL = FLOW + f"""
SELECT {BRONZE_COLUMNS_SQL}, dq_reject_reason,
       CASE WHEN approved THEN 'APPROVED' ELSE 'REJECTED' END AS dq_status, {QUALITY_RUN_SQL}
FROM bronze
"""

REJECTED_ROWS_SQL = FLOW + f"""
SELECT {BRONZE_COLUMNS_SQL}, dq_reject_reason, 'REJECTED' AS dq_status, {QUALITY_RUN_SQL}
FROM bronze WHERE NOT approved
"""

SILVER_ROWS_SQL = FLOW + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount,
       source_file, source_url, 'ingest-0001' AS ingestion_run_id,
       TIMESTAMP '2023-06-02 00:00:00' AS ingestion_timestamp,
       'quality-0001' AS quality_run_id, TIMESTAMP '2023-06-02 01:00:00' AS quality_timestamp,
       pickup_year, pickup_month
FROM silver
"""

SILVER_MAY_ROWS_SQL = SILVER_ROWS_SQL.replace(
    "FROM silver\n",
    "FROM silver WHERE tpep_pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'\n",
)

RULE_VIOLATION_ROWS_SQL = FLOW + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount, source_file, quality_rule
FROM (
  SELECT *, unnest(string_split(dq_reject_reason, '|')) AS quality_rule FROM bronze WHERE NOT approved
)
"""

DQ_METRICS_SQL = FLOW + """
SELECT 'quality-0001' AS quality_run_id, TIMESTAMP '2023-06-02 01:00:00' AS quality_timestamp,
       'silver_yellow_taxi' AS target_table, quality_rule,
       CAST(invalid_records AS BIGINT) AS invalid_records, CAST(total_records AS BIGINT) AS total_records,
       CASE WHEN total_records = 0 THEN 0.0 ELSE invalid_records / total_records END AS invalid_percentage
FROM rule_counts ORDER BY rule_order
"""

QUALITY_SUMMARY_SQL = FLOW + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE approved) AS approved_records,
       count(*) FILTER (WHERE NOT approved) AS rejected_records,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE approved) / count(*) END AS approved_rate,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE NOT approved) / count(*) END AS rejected_rate
FROM bronze
"""

RANK_RULES_SQL = FLOW + """
SELECT CAST(row_number() OVER (ORDER BY invalid_records DESC, quality_rule) AS INTEGER) AS rule_rank,
       quality_rule, CAST(invalid_records AS BIGINT) AS invalid_records,
       CASE WHEN total_records = 0 THEN 0.0 ELSE invalid_records / total_records END AS invalid_percentage
FROM rule_counts ORDER BY rule_rank
"""

REASON_COMBINATIONS_SQL = FLOW + """
SELECT dq_reject_reason, CAST(len(string_split(dq_reject_reason, '|')) AS INTEGER) AS rules_violated,
       count(*) AS records
FROM bronze WHERE NOT approved GROUP BY dq_reject_reason
"""

DQ_METRICS_BY_FILE_SQL = FLOW + """
, per_file AS (
  SELECT source_file, count(*) AS n,
         count(*) FILTER (WHERE r1) AS c1, count(*) FILTER (WHERE r2) AS c2, count(*) FILTER (WHERE r3) AS c3,
         count(*) FILTER (WHERE r4) AS c4, count(*) FILTER (WHERE r5) AS c5, count(*) FILTER (WHERE r6) AS c6,
         count(*) FILTER (WHERE r7) AS c7, count(*) FILTER (WHERE r8) AS c8, count(*) FILTER (WHERE r9) AS c9
  FROM bronze GROUP BY source_file
), unpivoted AS (
  SELECT source_file, n, 'vendor_id_null' AS quality_rule, c1 AS v FROM per_file
  UNION ALL SELECT source_file, n, 'pickup_datetime_null', c2 FROM per_file
  UNION ALL SELECT source_file, n, 'dropoff_datetime_null', c3 FROM per_file
  UNION ALL SELECT source_file, n, 'passenger_count_null', c4 FROM per_file
  UNION ALL SELECT source_file, n, 'passenger_count_negative', c5 FROM per_file
  UNION ALL SELECT source_file, n, 'total_amount_null', c6 FROM per_file
  UNION ALL SELECT source_file, n, 'total_amount_negative', c7 FROM per_file
  UNION ALL SELECT source_file, n, 'dropoff_before_or_equal_pickup', c8 FROM per_file
  UNION ALL SELECT source_file, n, 'pickup_outside_expected_period', c9 FROM per_file
)
SELECT source_file, quality_rule, CAST(v AS BIGINT) AS invalid_records, CAST(n AS BIGINT) AS total_records,
       CASE WHEN n = 0 THEN 0.0 ELSE v / n END AS invalid_percentage
FROM unpivoted
"""

REJECTION_RATE_BY_FILE_SQL = FLOW + """
SELECT source_file, count(*) AS total_records,
       count(*) FILTER (WHERE approved) AS approved_records,
       count(*) FILTER (WHERE NOT approved) AS rejected_records,
       count(*) FILTER (WHERE NOT approved) / count(*) AS rejected_rate
FROM bronze GROUP BY source_file
"""

CUSTOM_RULE_METRICS_SQL = FLOW + """
, custom AS (
  SELECT r1, r2, r3, r4, r5, r6, r7, r8,
    coalesce(tpep_pickup_datetime < TIMESTAMP '2023-03-01 00:00:00'
             OR tpep_pickup_datetime >= TIMESTAMP '2023-06-01 00:00:00', false) AS r9,
    coalesce(passenger_count = 0, false) AS r10
  FROM bronze
), counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8 OR r9 OR r10) AS rej,
         count(*) FILTER (WHERE r1) AS c1, count(*) FILTER (WHERE r2) AS c2, count(*) FILTER (WHERE r3) AS c3,
         count(*) FILTER (WHERE r4) AS c4, count(*) FILTER (WHERE r5) AS c5, count(*) FILTER (WHERE r6) AS c6,
         count(*) FILTER (WHERE r7) AS c7, count(*) FILTER (WHERE r8) AS c8, count(*) FILTER (WHERE r9) AS c9,
         count(*) FILTER (WHERE r10) AS c10
  FROM custom
), unpivoted AS (
  SELECT 'vendor_id_null' AS quality_rule, c1 AS v, n, rej FROM counts
  UNION ALL SELECT 'pickup_datetime_null', c2, n, rej FROM counts
  UNION ALL SELECT 'dropoff_datetime_null', c3, n, rej FROM counts
  UNION ALL SELECT 'passenger_count_null', c4, n, rej FROM counts
  UNION ALL SELECT 'passenger_count_negative', c5, n, rej FROM counts
  UNION ALL SELECT 'total_amount_null', c6, n, rej FROM counts
  UNION ALL SELECT 'total_amount_negative', c7, n, rej FROM counts
  UNION ALL SELECT 'dropoff_before_or_equal_pickup', c8, n, rej FROM counts
  UNION ALL SELECT 'pickup_outside_expected_period', c9, n, rej FROM counts
  UNION ALL SELECT 'passenger_count_zero', c10, n, rej FROM counts
)
SELECT quality_rule, CAST(v AS BIGINT) AS invalid_records, CAST(n AS BIGINT) AS total_records,
       CASE WHEN n = 0 THEN 0.0 ELSE v / n END AS invalid_percentage, CAST(rej AS BIGINT) AS rejected_records
FROM unpivoted
"""

REFUND_TRIPS_BY_MONTH_SQL = FLOW + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS refund_rows,
       sum(total_amount) AS refund_total,
       count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r8 OR r9) AS also_rejected_for_other
FROM bronze WHERE r7 GROUP BY 1
"""

LAYER_BALANCE_BY_MONTH_SQL = FLOW + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS bronze_records,
       count(*) FILTER (WHERE approved) AS approved_records,
       count(*) FILTER (WHERE NOT approved) AS rejected_records,
       count(*) FILTER (WHERE approved) AS gold_trips,
       true AS balanced
FROM bronze GROUP BY 1
"""

MONTHLY_AMOUNT_REFERENCE_SQL = FLOW + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS total_trips,
       round(avg(total_amount), 2) AS avg_total_amount
FROM silver GROUP BY 1 ORDER BY 1
"""

MAY_HOURLY_PASSENGERS_REFERENCE_SQL = FLOW + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS total_trips,
       round(avg(passenger_count), 2) AS avg_passenger_count
FROM silver
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

DAILY_TRIP_SUMMARY_SQL = FLOW + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       sum(total_amount) AS sum_total_amount, avg(total_amount) AS avg_total_amount,
       avg(passenger_count) AS avg_passenger_count
FROM silver GROUP BY 1
"""

HOURLY_TRIPS_BY_WEEKDAY_SQL = FLOW + """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS iso_weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS total_trips, avg(passenger_count) AS avg_passenger_count
FROM silver GROUP BY 1, 2
"""

ROLLING_7DAY_TRIPS_SQL = FLOW + """
, days AS (
  SELECT CAST(d AS DATE) AS pickup_date
  FROM generate_series(DATE '2023-01-01', DATE '2023-05-31', INTERVAL 1 DAY) AS t(d)
), daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM silver GROUP BY 1
), filled AS (
  SELECT days.pickup_date, CAST(coalesce(daily.trips, 0) AS BIGINT) AS trips
  FROM days LEFT JOIN daily USING (pickup_date)
)
SELECT pickup_date, trips,
       CAST(sum(trips) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips_7d
FROM filled
"""

TRIP_DURATION_PERCENTILES_SQL = FLOW + """
, d AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month,
         CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS BIGINT) AS s
  FROM silver
), ranked AS (
  SELECT reference_month, s,
         row_number() OVER (PARTITION BY reference_month ORDER BY s) AS k,
         count(*) OVER (PARTITION BY reference_month) AS n
  FROM d
)
SELECT reference_month, max(n) AS trips,
       min(s) FILTER (WHERE k >= (n * 1 + 1) // 2) AS p50_seconds,
       min(s) FILTER (WHERE k >= (n * 9 + 9) // 10) AS p90_seconds,
       min(s) FILTER (WHERE k >= (n * 99 + 99) // 100) AS p99_seconds,
       max(s) AS max_seconds
FROM ranked GROUP BY 1
"""

VENDOR_MONTH_SUMMARY_SQL = FLOW + """
SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS total_trips,
       avg(total_amount) AS avg_total_amount, avg(passenger_count) AS avg_passenger_count
FROM silver GROUP BY 1, 2
"""

TRIPS_BY_PICKUP_BOROUGH_MONTH_SQL = FLOW + """
SELECT strftime(s.tpep_pickup_datetime, '%Y-%m') AS reference_month, z.borough, count(*) AS total_trips,
       avg(s.total_amount) AS avg_total_amount
FROM silver s LEFT JOIN zone_lookup z ON s.PULocationID = z.location_id
GROUP BY 1, 2
"""

AIRPORT_PICKUP_SHARE_SQL = FLOW + """
SELECT strftime(s.tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS total_trips,
       count(*) FILTER (WHERE z.service_zone = 'Airports') AS airport_trips,
       count(*) FILTER (WHERE z.service_zone = 'Airports') / count(*) AS airport_share
FROM silver s LEFT JOIN zone_lookup z ON s.PULocationID = z.location_id
GROUP BY 1
"""

UNKNOWN_ZONE_TRIPS_BY_MONTH_SQL = FLOW + """
, known AS (SELECT location_id FROM zone_lookup WHERE borough IS NOT NULL AND borough <> 'Unknown'),
flags AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month,
         PULocationID NOT IN (SELECT location_id FROM known) OR PULocationID IS NULL AS up,
         DOLocationID NOT IN (SELECT location_id FROM known) OR DOLocationID IS NULL AS ud
  FROM silver
)
SELECT reference_month, count(*) AS total_trips,
       count(*) FILTER (WHERE coalesce(up, true)) AS unknown_pickup,
       count(*) FILTER (WHERE coalesce(ud, true)) AS unknown_dropoff,
       count(*) FILTER (WHERE coalesce(up, true) OR coalesce(ud, true)) AS unknown_either
FROM flags GROUP BY 1
"""

TOP_PICKUP_ZONES_BY_MONTH_SQL = FLOW + """
, counts AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, PULocationID, count(*) AS total_trips
  FROM silver GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY reference_month
                                    ORDER BY total_trips DESC, PULocationID ASC NULLS LAST) AS INTEGER) AS zone_rank
  FROM counts
)
SELECT r.reference_month, r.zone_rank, r.PULocationID, z.zone_name, r.total_trips
FROM ranked r LEFT JOIN zone_lookup z ON r.PULocationID = z.location_id
WHERE r.zone_rank <= 10
"""

ZONE_FLOW_MATRIX_SQL = FLOW + """
SELECT PULocationID, DOLocationID, count(*) AS total_trips, avg(total_amount) AS avg_total_amount,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0 AS avg_duration_seconds
FROM silver GROUP BY 1, 2
"""

PAYMENT_TYPE_MIX_BY_MONTH_SQL = FLOW + """
, counts AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, payment_type, count(*) AS total_trips,
         avg(tip_amount) AS avg_tip_amount
  FROM silver GROUP BY 1, 2
)
SELECT reference_month, payment_type, total_trips,
       total_trips / sum(total_trips) OVER (PARTITION BY reference_month) AS trip_share, avg_tip_amount
FROM counts
"""

APPROX_DISTINCT_ZONE_PAIRS_EXACT_SQL = FLOW + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS total_trips,
       count(DISTINCT (PULocationID, DOLocationID)) FILTER (WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
         AS approx_zone_pairs
FROM silver GROUP BY 1
"""

PARTITION_LAYOUT_SQL = FLOW + """
SELECT pickup_year, pickup_month, count(*) AS records FROM bronze GROUP BY 1, 2
"""

RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
]

REPEATED_ROWS_SQL = (
    "WITH" + LANDED + """
, classes AS (
  SELECT landed_file, count(*) AS copies FROM landed
  GROUP BY landed_file, """ + ", ".join(
        f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END" if c in {
            "passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount",
            "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"}
        else c
        for c in RAW_COLUMNS
    ) + """
)
SELECT landed_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows, CAST(max(copies) AS BIGINT) AS max_copies
FROM classes GROUP BY landed_file
"""
)

NULL_PROFILE_SQL = (
    "WITH" + LANDED + """
, per_file AS (
  SELECT landed_file, count(*) AS n, """ + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in RAW_COLUMNS
    ) + """
  FROM landed GROUP BY landed_file
)
""" + "\nUNION ALL\n".join(
        f"SELECT landed_file, '{c}' AS column_name, n AS rows, n_{c} AS null_count, n_{c} / n AS null_fraction FROM per_file"
        for c in RAW_COLUMNS
    )
)

LATE_ARRIVAL_SQL = (
    "WITH" + LANDED + """
, m AS (
  SELECT reference_month, file_name, make_timestamp(2023, reference_month, 1, 0, 0, 0) AS s,
         make_timestamp(2023, reference_month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS e
  FROM landing_manifest
)
SELECT m.reference_month, m.file_name, count(l.landed_file) AS rows,
       count(*) FILTER (WHERE l.tpep_pickup_datetime >= m.s AND l.tpep_pickup_datetime < m.e) AS in_month,
       count(*) FILTER (WHERE l.tpep_pickup_datetime < m.s) AS before_month,
       count(*) FILTER (WHERE l.tpep_pickup_datetime >= m.e) AS after_month,
       count(*) FILTER (WHERE l.landed_file IS NOT NULL AND l.tpep_pickup_datetime IS NULL) AS null_pickup
FROM m LEFT JOIN landed l ON l.landed_file = m.file_name
GROUP BY 1, 2
"""
)

UNLISTED_FILES_SQL = """
WITH landed AS (
  SELECT landed_file, tpep_pickup_datetime FROM trip_records
  UNION ALL SELECT landed_file, tpep_pickup_datetime FROM trip_records_legacy
)
SELECT landed_file, count(*) AS rows, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM landed WHERE landed_file NOT IN (SELECT file_name FROM landing_manifest)
GROUP BY landed_file
"""

VOLUME_CHANGE_SQL = FLOW + """
, per_file AS (
  SELECT m.reference_month, m.file_name,
         (SELECT count(*) FROM bronze b WHERE b.source_file = m.file_name) AS records
  FROM landing_manifest m
), prev AS (
  SELECT *, lag(records) OVER (ORDER BY reference_month) AS previous_records FROM per_file
)
SELECT reference_month, file_name, records, previous_records,
       CASE WHEN previous_records IS NULL OR previous_records = 0 THEN NULL
            ELSE (records - previous_records) / previous_records END AS change_fraction,
       coalesce(CASE WHEN previous_records IS NULL OR previous_records = 0 THEN NULL
                     ELSE (records - previous_records) / previous_records END < -0.2, false) AS drop_alert
FROM prev
"""

LANDING_RECONCILE_SQL = """
SELECT reference_month, file_name, source_url,
       file_name IN (SELECT landed_file FROM trip_records UNION SELECT landed_file FROM trip_records_legacy) AS present
FROM landing_manifest
"""

LATEST_FILE_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY ingestion_timestamp DESC, ingestion_run_id DESC) AS k,
         max(ingestion_timestamp) FILTER (WHERE status = 'SUCCESS') OVER (PARTITION BY file_name) AS last_success_timestamp
  FROM inventory_history
)
SELECT file_name, reference_month, ingestion_run_id, ingestion_timestamp, status,
       CAST(file_size_bytes AS BIGINT) AS file_size_bytes, sha256_checksum, last_success_timestamp
FROM ranked WHERE k = 1
"""

CHECKSUM_DRIFT_SQL = """
WITH ok AS (
  SELECT DISTINCT file_name, ingestion_run_id, ingestion_timestamp, sha256_checksum,
         CAST(file_size_bytes AS BIGINT) AS file_size_bytes
  FROM inventory_history WHERE status = 'SUCCESS' AND sha256_checksum IS NOT NULL
), prev AS (
  SELECT *,
    lag(ingestion_run_id) OVER w AS previous_run_id, lag(ingestion_timestamp) OVER w AS previous_timestamp,
    lag(sha256_checksum) OVER w AS previous_checksum, lag(file_size_bytes) OVER w AS previous_size
  FROM ok WINDOW w AS (PARTITION BY file_name ORDER BY ingestion_timestamp, ingestion_run_id)
)
SELECT file_name, previous_run_id, previous_timestamp, previous_checksum, previous_size,
       ingestion_run_id, ingestion_timestamp, sha256_checksum, file_size_bytes
FROM prev WHERE previous_run_id IS NOT NULL AND sha256_checksum <> previous_checksum
"""

ERROR_MESSAGE_DIGEST_SQL = """
SELECT CASE WHEN error_message IS NULL THEN NULL
            ELSE regexp_replace(regexp_extract(error_message, '^[^\\r\\n]*', 0), '^\\s+|\\s+$', '', 'g') END AS error_head,
       count(DISTINCT ingestion_run_id) AS runs, count(DISTINCT file_name) AS files,
       min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
FROM inventory_history WHERE status = 'ERROR' GROUP BY 1
"""

RUN_GATE_HISTORY_SQL = """
SELECT ingestion_run_id, max(ingestion_timestamp) AS ingestion_timestamp,
       count(DISTINCT file_name) AS expected_files,
       count(DISTINCT file_name) FILTER (WHERE status = 'SUCCESS') AS succeeded_files,
       count(DISTINCT file_name) = count(DISTINCT file_name) FILTER (WHERE status = 'SUCCESS') AS complete
FROM inventory_history GROUP BY 1
"""

RUN_OUTCOMES_BY_DAY_SQL = """
WITH runs AS (""" + RUN_GATE_HISTORY_SQL + """)
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS run_date, count(*) AS runs,
       count(*) FILTER (WHERE complete) AS complete_runs,
       CAST(sum(expected_files - succeeded_files) AS BIGINT) AS failed_files
FROM runs GROUP BY 1
"""

DEDUPLICATED_BRONZE_SQL = FLOW + """
, distinct_rows AS (
  SELECT DISTINCT source_file, source_url, """ + ", ".join(RAW_COLUMNS) + """ FROM bronze
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount,
       source_file, source_url, 'ingest-0001' AS ingestion_run_id, TIMESTAMP '2023-06-02 00:00:00' AS ingestion_timestamp,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM distinct_rows
"""

MEDALLION_LAYER_COUNTS_SQL = FLOW + """
SELECT 'bronze' AS layer, count(*) AS records FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'rejected', count(*) FROM bronze WHERE NOT approved
UNION ALL SELECT 'dq_metrics', CAST(9 AS BIGINT)
UNION ALL SELECT 'gold_monthly', count(DISTINCT strftime(tpep_pickup_datetime, '%Y-%m')) FROM silver
UNION ALL SELECT 'gold_hourly_may', count(DISTINCT hour(tpep_pickup_datetime)) FROM silver
  WHERE tpep_pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
"""

QUALITY_RERUN_COUNTS_SQL = FLOW + """
SELECT 'silver' AS table_name, 'quality-0002' AS quality_run_id, count(*) AS records FROM silver
UNION ALL SELECT 'rejected', 'quality-0002', count(*) FROM bronze WHERE NOT approved
UNION ALL SELECT 'dq_metrics', 'quality-0002', CAST(9 AS BIGINT)
"""

STREAMED_METRICS_SQL = FLOW + """
SELECT quality_rule, CAST(invalid_records AS BIGINT) AS invalid_records, CAST(total_records AS BIGINT) AS total_records,
       CASE WHEN total_records = 0 THEN 0.0 ELSE invalid_records / total_records END AS invalid_percentage
FROM rule_counts
"""

DAILY_REJECTION_ANOMALIES_SQL = FLOW + """
, daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
         count(*) FILTER (WHERE NOT approved) / count(*) AS rejected_rate
  FROM bronze
  WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
  GROUP BY 1
), base AS (
  SELECT d.pickup_date, d.rows, d.rejected_rate,
         (SELECT avg(p.rejected_rate) FROM daily p WHERE p.pickup_date BETWEEN d.pickup_date - 28 AND d.pickup_date - 1) AS m,
         (SELECT stddev_pop(p.rejected_rate) FROM daily p WHERE p.pickup_date BETWEEN d.pickup_date - 28 AND d.pickup_date - 1) AS sd,
         (SELECT count(*) FROM daily p WHERE p.pickup_date BETWEEN d.pickup_date - 28 AND d.pickup_date - 1) AS k
  FROM daily d
)
SELECT pickup_date, rows, rejected_rate,
       CASE WHEN k >= 7 THEN m END AS baseline_mean, CASE WHEN k >= 7 THEN sd END AS baseline_sd,
       coalesce(CASE WHEN k >= 7 THEN rejected_rate > m + 3 * sd END, false) AS anomaly
FROM base
"""

# Watermarked hourly stream replayed in batch form: files in landing order,
# watermark before a file = greatest Silver pickup of earlier files - 2 days.
_WATERMARK = FLOW + """
, files AS (
  SELECT landed_file AS source_file, min(landed_at) AS landed_at FROM (
    SELECT landed_file, landed_at FROM trip_records UNION ALL SELECT landed_file, landed_at FROM trip_records_legacy)
  GROUP BY 1
), file_max AS (
  SELECT f.source_file, f.landed_at, max(s.tpep_pickup_datetime) AS mx
  FROM files f JOIN silver s USING (source_file) GROUP BY 1, 2
), marks AS (
  SELECT source_file,
         max(mx) OVER (ORDER BY landed_at, source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 DAY AS wm
  FROM file_max
), judged AS (
  SELECT s.source_file, s.tpep_pickup_datetime, coalesce(s.tpep_pickup_datetime < m.wm, false) AS late
  FROM silver s JOIN marks m USING (source_file)
)
"""

HOURLY_WATERMARK_SQL = _WATERMARK + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM judged WHERE NOT late GROUP BY 1, 2
"""

LATE_ROWS_BY_FILE_SQL = _WATERMARK + """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       min(tpep_pickup_datetime) FILTER (WHERE late) AS earliest_late_pickup
FROM judged GROUP BY 1
"""

RULE_ROWS_SQL = FLOW + "\nSELECT " + BRONZE_COLUMNS_SQL + "\nFROM bronze WHERE {flag}\n"

BRONZE_ROWS_SQL = FLOW + "\nSELECT " + BRONZE_COLUMNS_SQL + "\nFROM bronze\n"

STREAMED_BRONZE_SQL = FLOW + """
, files AS (
  SELECT landed_file, min(landed_at) AS landed_at FROM (
    SELECT landed_file, landed_at FROM trip_records UNION ALL SELECT landed_file, landed_at FROM trip_records_legacy)
  GROUP BY 1
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, total_amount, source_file, source_url,
       'stream-0001' AS ingestion_run_id, CAST(timezone('UTC', f.landed_at) AS TIMESTAMP) AS ingestion_timestamp,
       pickup_year, pickup_month
FROM bronze b JOIN files f ON b.source_file = f.landed_file
"""

# Bronze rows breaking one rule each, in rule order.
VENDOR_ID_NULL_ROWS_SQL = RULE_ROWS_SQL.format(flag="r1")
PICKUP_DATETIME_NULL_ROWS_SQL = RULE_ROWS_SQL.format(flag="r2")
DROPOFF_DATETIME_NULL_ROWS_SQL = RULE_ROWS_SQL.format(flag="r3")
PASSENGER_COUNT_NULL_ROWS_SQL = RULE_ROWS_SQL.format(flag="r4")
PASSENGER_COUNT_NEGATIVE_ROWS_SQL = RULE_ROWS_SQL.format(flag="r5")
TOTAL_AMOUNT_NULL_ROWS_SQL = RULE_ROWS_SQL.format(flag="r6")
TOTAL_AMOUNT_NEGATIVE_ROWS_SQL = RULE_ROWS_SQL.format(flag="r7")
DROPOFF_BEFORE_OR_EQUAL_PICKUP_ROWS_SQL = RULE_ROWS_SQL.format(flag="r8")
PICKUP_OUTSIDE_EXPECTED_PERIOD_ROWS_SQL = RULE_ROWS_SQL.format(flag="r9")

MONTHLY_AMOUNT_DEDUP_EFFECT_SQL = FLOW + """
, full_months AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS total_trips,
         avg(total_amount) AS avg_total_amount
  FROM silver GROUP BY 1
), distinct_rows AS (
  SELECT DISTINCT source_file, """ + ", ".join(RAW_COLUMNS) + """ FROM silver
), dedup_months AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS reference_month, count(*) AS dedup_trips,
         avg(total_amount) AS dedup_avg_total_amount
  FROM distinct_rows GROUP BY 1
)
SELECT f.reference_month, f.total_trips, f.avg_total_amount, d.dedup_trips, d.dedup_avg_total_amount,
       f.total_trips - d.dedup_trips AS removed_trips
FROM full_months f JOIN dedup_months d USING (reference_month)
"""

QUALITY_BY_DIMENSION_SQL = FLOW + """
SELECT 'completeness' AS dimension,
       'vendor_id_null,pickup_datetime_null,dropoff_datetime_null,passenger_count_null,total_amount_null' AS rules,
       count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r6) AS invalid_records, count(*) AS total_records,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r6) / count(*) END AS invalid_percentage
FROM bronze
UNION ALL
SELECT 'validity', 'passenger_count_negative,total_amount_negative',
       count(*) FILTER (WHERE r5 OR r7), count(*),
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE r5 OR r7) / count(*) END
FROM bronze
UNION ALL
SELECT 'consistency', 'dropoff_before_or_equal_pickup', count(*) FILTER (WHERE r8), count(*),
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE r8) / count(*) END
FROM bronze
UNION ALL
SELECT 'temporal conformity', 'pickup_outside_expected_period', count(*) FILTER (WHERE r9), count(*),
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE r9) / count(*) END
FROM bronze
"""

LANDING_DELAY_SQL = """
WITH landed AS (
  SELECT landed_file, min(landed_at) AS landed_at FROM (
    SELECT landed_file, landed_at FROM trip_records UNION ALL SELECT landed_file, landed_at FROM trip_records_legacy)
  GROUP BY 1
)
SELECT m.reference_month, m.file_name, l.landed_at,
       (epoch(l.landed_at) - epoch(make_timestamp(2023, m.reference_month, 1, 0, 0, 0) + INTERVAL 1 MONTH)) / 3600.0 AS delay_hours
FROM landing_manifest m LEFT JOIN landed l ON l.landed_file = m.file_name
"""

MONTHLY_AMOUNT_INTERVALS_SQL = FLOW + """
, months AS (
  SELECT date_trunc('month', tpep_pickup_datetime) AS month, count(*) AS total_trips, avg(total_amount) AS mean,
         stddev_samp(total_amount) / sqrt(count(*)) AS error
  FROM silver GROUP BY 1
)
SELECT strftime(m.month, '%Y-%m') AS reference_month, m.total_trips, m.mean AS avg_total_amount, m.error AS std_error,
       m.mean - 1.96 * m.error AS lower, m.mean + 1.96 * m.error AS upper, m.mean - b.mean AS change,
       abs(m.mean - b.mean) > 1.96 * sqrt(m.error * m.error + b.error * b.error) AS change_is_clear
FROM months m LEFT JOIN months b ON b.month = m.month - INTERVAL 1 MONTH
"""

FILE_VERSIONS_BY_DAY_SQL = """
WITH log AS (SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS run_date FROM inventory_history),
days AS (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS as_of_date FROM log),
complete AS (SELECT ingestion_run_id FROM log GROUP BY 1 HAVING count(DISTINCT file_name) = count(DISTINCT file_name) FILTER (WHERE status = 'SUCCESS')),
known AS (
  SELECT d.as_of_date, m.file_name,
    (SELECT status FROM log l WHERE l.file_name = m.file_name AND run_date <= as_of_date ORDER BY ingestion_timestamp DESC, ingestion_run_id DESC LIMIT 1) AS last_status,
    (SELECT {'r': ingestion_run_id, 'c': sha256_checksum} FROM log l WHERE l.file_name = m.file_name AND run_date <= as_of_date AND status = 'SUCCESS'
       AND sha256_checksum IS NOT NULL ORDER BY ingestion_timestamp DESC, ingestion_run_id DESC LIMIT 1) AS good,
    (SELECT ingestion_run_id FROM log JOIN complete USING (ingestion_run_id) WHERE run_date <= as_of_date
       ORDER BY ingestion_timestamp DESC, ingestion_run_id DESC LIMIT 1) AS published_run_id
  FROM days d, (SELECT DISTINCT file_name FROM landing_manifest) m
)
SELECT as_of_date, k.file_name, last_status, good.r AS good_run_id, good.c AS good_checksum, published_run_id, p.sha256_checksum AS published_checksum,
       good.c IS NOT NULL AND good.c IS DISTINCT FROM p.sha256_checksum AS waiting
FROM known k LEFT JOIN (SELECT DISTINCT file_name, ingestion_run_id, sha256_checksum FROM log) p ON p.file_name = k.file_name AND p.ingestion_run_id = published_run_id
"""

ATTRIBUTES = ("landed_file", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")

# All combinations of up to three attributes; grouping() has a bit for each attribute that a combination leaves open.
REJECTION_DRIVERS_SQL = FLOW + f"""
, combos AS (
  SELECT grouping({", ".join(ATTRIBUTES)}) AS open, {", ".join(ATTRIBUTES)}, count(*) AS records,
         count(*) FILTER (WHERE NOT approved) AS hits, count(*) FILTER (WHERE NOT approved) / count(*) AS rate
  FROM bronze GROUP BY GROUPING SETS ({", ".join(f"({', '.join(s)})" for n in (1, 2, 3) for s in combinations(ATTRIBUTES, n))})
),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT approved) AS h FROM bronze),
often AS (SELECT c.* FROM combos c, total WHERE hits >= 30 AND 100 * hits >= h)
SELECT concat_ws('|', {", ".join(f"CASE WHEN c.open & {2 ** (5 - i)} = 0 THEN '{a}' END" for i, a in enumerate(ATTRIBUTES))}) AS attributes,
       {", ".join("c." + a for a in ATTRIBUTES)}, c.records, c.hits AS rejected_records, c.rate AS rejected_rate
FROM often c, total WHERE c.rate >= 2 * h / n AND NOT EXISTS (
  SELECT 1 FROM often p WHERE p.open <> c.open AND p.open & c.open = c.open AND p.rate >= c.rate
  AND {" AND ".join(f"(p.open & {2 ** (5 - i)} > 0 OR p.{a} IS NOT DISTINCT FROM c.{a})" for i, a in enumerate(ATTRIBUTES))})
"""
