"""Reference SQL (DuckDB dialect) for catalog, message and example queries, over views named
after the tables. Each statement says what its query returns, independently of the Spark plan."""

from __future__ import annotations

from drivelog import schemas


def _list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


_CAMS = _list(schemas.CAMERA_TOPICS)
_GPS = _list(schemas.GPS_TOPICS)
_DATASET = "CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '.' END"
_NS = "CAST(trunc({c} * 1e9) AS BIGINT)"

DISCOVER_DATASETS_SQL = f"""
SELECT {_DATASET} AS dataset, path, length FROM bag_files
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^/]*\\.bag$')
"""

LOG_CATALOG_SQL = f"""
SELECT {_DATASET} AS dataset, path, {_NS.format(c='start')} AS start_ns, {_NS.format(c='"end"')} AS end_ns,
       {_NS.format(c='duration')} AS duration_ns, messages,
       list_sort(list_transform(topics, lambda t: {{'topic': t.topic, 'messages': t.messages}})) AS topics
FROM bag_infos
"""

DROP_EMPTY_LOGS_SQL = f"""
SELECT {_DATASET} AS dataset, path, {_NS.format(c='start')} AS start_ns, {_NS.format(c='"end"')} AS end_ns
FROM bag_infos WHERE start IS NOT NULL AND "end" IS NOT NULL
"""

_ADMIT = f"""
WITH RECURSIVE logs AS (
  SELECT {_DATASET} AS dataset, path, {_NS.format(c='start')} AS start_ns, {_NS.format(c='"end"')} AS end_ns,
         row_number() OVER (PARTITION BY {_DATASET} ORDER BY path) AS i
  FROM bag_infos WHERE start IS NOT NULL AND "end" IS NOT NULL),
walk AS (
  SELECT dataset, path, start_ns, end_ns, i, start_ns AS lo, end_ns AS hi, true AS admitted FROM logs WHERE i = 1
  UNION ALL
  SELECT l.dataset, l.path, l.start_ns, l.end_ns, l.i,
         CASE WHEN ok THEN least(w.lo, l.start_ns) ELSE w.lo END,
         CASE WHEN ok THEN greatest(w.hi, l.end_ns) ELSE w.hi END, ok
  FROM walk w JOIN logs l ON l.dataset = w.dataset AND l.i = w.i + 1,
       LATERAL (SELECT l.start_ns - 600000000000 <= w.hi AND w.lo <= l.end_ns + 600000000000 AS ok))
"""

ADMIT_LOGS_SQL = _ADMIT + "SELECT dataset, path, start_ns, end_ns, admitted FROM walk"

DATASET_EXTENT_SQL = _ADMIT + """
SELECT dataset, min(start_ns) AS start_ns, max(end_ns) AS end_ns, count(*) AS logs
FROM walk WHERE admitted GROUP BY dataset
"""

_TOPICS = _ADMIT + f""",
rows AS (
  SELECT w.dataset, w.path, w.start_ns, t.topic, t.messages
  FROM walk w JOIN bag_infos b ON b.path = w.path, unnest(b.topics) AS u(t)
  WHERE w.admitted AND NOT (t.topic = '{schemas.GPS_OLD_TOPIC}'
        AND list_contains(list_transform(b.topics, lambda x: x.topic), '{schemas.GPS_NEW_TOPIC}')))
"""

TOPIC_FILE_INDEX_SQL = _TOPICS + """
SELECT dataset, topic, list(path ORDER BY start_ns, path) AS files FROM rows GROUP BY dataset, topic
"""

EXPECTED_COUNTS_SQL = _TOPICS + f"""
SELECT dataset,
       CAST(coalesce(sum(messages) FILTER (WHERE topic IN ({_list(schemas.PROFILES['dump'])})), 0) AS BIGINT) AS dump_messages,
       CAST(coalesce(sum(messages) FILTER (WHERE topic IN ({_list(schemas.PROFILES['export'])})), 0) AS BIGINT) AS export_messages,
       CAST(coalesce(sum(messages) FILTER (WHERE topic IN ({_CAMS})), 0) AS BIGINT) AS images
FROM rows GROUP BY dataset
"""

_REMAP = f"""
remap AS (SELECT {_DATASET} AS dataset,
                 bool_or(regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^2016-10-25[^/]*\\.bag$')) AS remap
          FROM {{source}} GROUP BY 1)
"""

_REMAP_BAG_FILES = _REMAP.format(
    source="(SELECT path FROM bag_files WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^/]*\\.bag$'))")

_CATALOG_SELECT = f"""
SELECT {_DATASET.replace('path', 'f.path')} AS dataset, f.path,
       {_NS.format(c='b.start')} AS start_ns, {_NS.format(c='b."end"')} AS end_ns,
       {_NS.format(c='b.duration')} AS duration_ns, coalesce(b.messages, 0) AS messages,
       CASE WHEN b.start IS NULL OR b."end" IS NULL THEN 'empty' WHEN w.admitted THEN 'admitted' ELSE 'orphan' END AS status,
       coalesce(r.remap, false) AS remap
FROM bag_files f LEFT JOIN bag_infos b ON b.path = f.path LEFT JOIN walk w ON w.path = f.path
LEFT JOIN remap r ON r.dataset = {_DATASET.replace('path', 'f.path')}
WHERE regexp_matches(regexp_extract(f.path, '([^/]*)$', 1), '^[^/]*\\.bag$')
"""

CATALOG_LOGS_SQL = _ADMIT + ", " + _REMAP_BAG_FILES + _CATALOG_SELECT

REMAP_CAMERAS_SQL = "WITH " + _REMAP.format(source="bag_infos") + f""",
m AS (SELECT DISTINCT dataset, path, seq, topic, frame_id FROM messages)
SELECT m.dataset, m.path, m.seq,
       CASE WHEN coalesce(r.remap, false) AND starts_with(topic, '/left_camera/') THEN '/center_camera/' || substr(topic, 14)
            WHEN coalesce(r.remap, false) AND starts_with(topic, '/center_camera/') THEN '/left_camera/' || substr(topic, 16)
            ELSE topic END AS topic,
       CASE WHEN coalesce(r.remap, false) AND frame_id = 'left_camera' THEN 'center_camera'
            WHEN coalesce(r.remap, false) AND frame_id = 'center_camera' THEN 'left_camera'
            ELSE frame_id END AS frame_id,
       coalesce(r.remap, false) AS remapped
FROM m LEFT JOIN remap r ON r.dataset = m.dataset
"""

PREFER_GPS_TOPIC_SQL = f"""
WITH pref AS (SELECT path FROM bag_infos
              WHERE list_contains(list_transform(topics, lambda t: t.topic), '{schemas.GPS_NEW_TOPIC}')
                AND list_contains(list_transform(topics, lambda t: t.topic), '{schemas.GPS_OLD_TOPIC}'))
SELECT DISTINCT dataset, path, seq, topic, ts_ns FROM messages m
WHERE topic IN ({_GPS}) AND NOT (topic = '{schemas.GPS_OLD_TOPIC}' AND path IN (SELECT path FROM pref))
"""

_KIND = f"""CASE WHEN starts_with(topic, '/left_camera') OR starts_with(topic, '/center_camera')
                      OR starts_with(topic, '/right_camera') THEN 'camera'
                 WHEN topic = '{schemas.STEERING_TOPIC}' THEN 'steering' WHEN topic IN ({_GPS}) THEN 'gps'
                 WHEN topic = '{schemas.IMU_TOPIC}' THEN 'imu' WHEN topic = '{schemas.GEAR_TOPIC}' THEN 'gear'
                 WHEN topic = '{schemas.THROTTLE_TOPIC}' THEN 'throttle' WHEN topic = '{schemas.BRAKE_TOPIC}' THEN 'brake'
                 WHEN topic = '{schemas.WHEEL_SPEED_TOPIC}' THEN 'wheel_speed' END"""
_SIDE = """CASE WHEN starts_with(topic, '/left_camera') THEN 'left' WHEN starts_with(topic, '/center_camera') THEN 'center'
                WHEN starts_with(topic, '/right_camera') THEN 'right' END"""

ROUTE_MESSAGES_SQL = f"""
SELECT dataset, path, seq, topic, {_KIND} AS kind, CASE WHEN {_KIND} = 'camera' THEN {_SIDE} END AS side
FROM (SELECT DISTINCT dataset, path, seq, topic FROM messages)
"""

FILTER_TOPICS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS profile, topic, count(*) AS messages FROM (SELECT DISTINCT path, seq, topic FROM messages) "
    f"WHERE topic IN ({_list(topics)}) GROUP BY topic"
    for name, topics in schemas.PROFILES.items())

UNION_LOGS_SQL = f"""
SELECT dataset, kind, count(*) AS messages, count(DISTINCT path) AS files, min(ts_ns) AS first_ts_ns,
       max(ts_ns) AS last_ts_ns
FROM (SELECT DISTINCT dataset, path, seq, topic, ts_ns, {_KIND} AS kind FROM messages)
WHERE kind IS NOT NULL GROUP BY dataset, kind
"""

_SIDE_RANK = "CASE WHEN side = 'center' THEN 0 WHEN side = 'left' THEN 1 ELSE 2 END"

UNION_DATASETS_SQL = f"""
SELECT dataset, path, seq, side, ts_ns,
       row_number() OVER (PARTITION BY dataset ORDER BY ts_ns, {_SIDE_RANK}, path, seq) AS ordinal
FROM (SELECT DISTINCT dataset, path, seq, ts_ns, {_SIDE} AS side FROM messages WHERE topic IN ({_CAMS}))
"""

ORDER_EVENTS_SQL = f"""
SELECT dataset, kind, path, seq, ts_ns,
       row_number() OVER (PARTITION BY dataset, kind ORDER BY ts_ns,
                          CASE WHEN kind = 'camera' THEN {_SIDE_RANK} ELSE 0 END, path, seq) AS rank
FROM (SELECT DISTINCT dataset, path, seq, ts_ns, {_KIND} AS kind, {_SIDE} AS side FROM messages
      WHERE topic IN ({_list(schemas.PROFILES['export'])}))
"""

SHIFT_CLOCKS_SQL = f"""
SELECT dataset, path, seq, kind,
       ts_ns + CASE WHEN kind IN ('steering', 'gear') THEN -20000000 ELSE 150000000 END AS ts_ns
FROM (SELECT DISTINCT dataset, path, seq, ts_ns, {_KIND} AS kind FROM messages)
WHERE kind IN ('steering', 'gear', 'gps')
"""

TIME_COLUMNS_SQL = """
SELECT path, seq, ts_ns, make_timestamp(ts_ns // 1000) AS event_time,
       strftime(make_timestamp(ts_ns // 1000), '%Y-%m-%dT%H:%M:%S.%f') AS event_text,
       ts_ns // 1000000000 AS seconds, lpad(CAST(ts_ns % 1000000000 AS VARCHAR), 9, '0') AS nanos
FROM (SELECT DISTINCT path, seq, ts_ns FROM messages)
"""

FRAME_PATHS_SQL = f"""
SELECT dataset, path, seq, filename,
       row_number() OVER (PARTITION BY dataset, filename ORDER BY path DESC, seq DESC) = 1 AS owner
FROM (SELECT DISTINCT dataset, path, seq, {_SIDE} || '/' || CAST(ts_ns AS VARCHAR) || '.jpg' AS filename
      FROM messages WHERE topic IN ({_CAMS}))
"""


def _table(topic_filter: str, fields: str) -> str:
    return (f"SELECT DISTINCT dataset, path, seq, ts_ns AS timestamp, {fields} FROM messages "
            f"WHERE {topic_filter}")


STEERING_TABLE_SQL = _table(f"topic = '{schemas.STEERING_TOPIC}'",
                            "steering.steering_wheel_angle AS angle, steering.steering_wheel_torque AS torque, "
                            "steering.speed AS speed")
GPS_TABLE_SQL = (f"SELECT DISTINCT dataset, path, seq, topic, ts_ns AS timestamp, gps.status.status AS status, "
                 f"gps.status.service AS service, gps.latitude AS lat, gps.longitude AS long, gps.altitude AS alt "
                 f"FROM messages WHERE topic IN ({_GPS})")
IMU_TABLE_SQL = _table(f"topic = '{schemas.IMU_TOPIC}'",
                       "imu.linear_acceleration.x AS ax, imu.linear_acceleration.y AS ay, imu.linear_acceleration.z AS az")
GEAR_TABLE_SQL = _table(f"topic = '{schemas.GEAR_TOPIC}'", "gear.state.gear AS gear_state, gear.cmd.gear AS gear_cmd")
THROTTLE_TABLE_SQL = _table(f"topic = '{schemas.THROTTLE_TOPIC}'", "throttle.pedal_input AS throttle_input")
BRAKE_TABLE_SQL = _table(f"topic = '{schemas.BRAKE_TOPIC}'", "brake.pedal_input AS brake_input")

DUMP_COUNTS_SQL = f"""
SELECT dataset, count(*) FILTER (WHERE topic IN ({_CAMS})) AS images,
       count(*) FILTER (WHERE topic IN ({_list([schemas.STEERING_TOPIC, *schemas.GPS_TOPICS, schemas.IMU_TOPIC,
                                              schemas.GEAR_TOPIC, schemas.THROTTLE_TOPIC, schemas.BRAKE_TOPIC])})) AS messages
FROM (SELECT DISTINCT dataset, path, seq, topic FROM messages) GROUP BY dataset
"""

_DRAW = ("CAST(('0x' || substr(md5('0|' || dataset || '|' || side || '|' || CAST(ts_ns AS VARCHAR)), 1, 8))"
         " AS UBIGINT) / 4294967296.0")

ASSIGN_SPLIT_SQL = f"""
SELECT dataset, path, seq, side, ts_ns, {_DRAW} AS draw,
       CASE WHEN {_DRAW} < 0.8 THEN 'train' WHEN {_DRAW} < 1.0 THEN 'validation' ELSE 'discarded' END AS split_name
FROM (SELECT DISTINCT dataset, path, seq, ts_ns, {_SIDE} AS side FROM messages WHERE topic IN ({_CAMS}))
"""

FILTER_VALIDATION_CAMERAS_SQL = f"""
SELECT dataset, path, seq, side, ts_ns,
       CASE WHEN {_DRAW} < 0.8 THEN 'train' WHEN {_DRAW} < 1.0 AND side = 'center' THEN 'validation'
            ELSE 'discarded' END AS outcome
FROM (SELECT DISTINCT dataset, path, seq, ts_ns, {_SIDE} AS side FROM messages WHERE topic IN ({_CAMS}))
"""

SNIFF_FORMATS_SQL = f"""
SELECT dataset, path, seq,
       CASE WHEN hex(image.data[1:3]) = 'FFD8FF' THEN 'jpg' WHEN hex(image.data[1:8]) = '89504E470D0A1A0A' THEN 'png'
       END AS detected,
       CAST(coalesce(octet_length(image.data), 0) AS BIGINT) AS length
FROM (SELECT DISTINCT ON (path, seq) * FROM messages WHERE topic IN ({_list(schemas.COMPRESSED_CAMERA_TOPICS)}))
"""

PROJECT_EXAMPLES_SQL = """
SELECT shard, "offset", coalesce(image_timestamp, -1) AS image_timestamp,
       coalesce(image_encoded, ''::BLOB) AS image_encoded,
       coalesce(steer_angle, [0.0::FLOAT, 0.0::FLOAT]) AS steer_angle,
       coalesce(steer_timestamp, [-1::BIGINT, -1::BIGINT]) AS steer_timestamp,
       len(coalesce(steer_angle, [0.0::FLOAT, 0.0::FLOAT])) = 2 AND len(coalesce(steer_timestamp, [-1, -1])) = 2 AS sizes_ok
FROM (SELECT DISTINCT ON (shard, "offset") * FROM example_records)
"""

_TRAIN = """(SELECT DISTINCT shard, "offset" FROM example_records
             WHERE starts_with(regexp_extract(shard, '([^/]*)$', 1), 'train-'))"""

SCAN_EXAMPLES_SQL = f"""
SELECT r.shard, r."offset", row_number() OVER (ORDER BY r.shard, r."offset") - 1 AS ordinal,
       r.image_timestamp, r.image_frame_id, r.image_encoded
FROM (SELECT DISTINCT ON (shard, "offset") * FROM example_records) r
WHERE starts_with(regexp_extract(r.shard, '([^/]*)$', 1), 'train-')
"""

BATCH_EXAMPLES_SQL = f"""
WITH n AS (SELECT shard, "offset", row_number() OVER (ORDER BY shard, "offset") - 1 AS i, count(*) OVER () AS total
           FROM {_TRAIN})
SELECT shard, "offset", i // 10 AS batch, i % 10 AS position FROM n WHERE i // 10 < total // 10
"""

LIMIT_EXAMPLES_SQL = f"""
WITH n AS (SELECT shard, "offset", row_number() OVER (ORDER BY shard, "offset") - 1 AS i, count(*) OVER () AS total
           FROM {_TRAIN})
SELECT shard, "offset", i // 10 AS batch FROM n WHERE i // 10 < total // 10 AND i // 10 < 10
"""

_CLEAN = _ADMIT + ", " + _REMAP.format(
    source="(SELECT path FROM bag_files WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^/]*\\.bag$'))") + f""",
pref AS (SELECT path FROM bag_infos
         WHERE list_contains(list_transform(topics, lambda t: t.topic), '{schemas.GPS_NEW_TOPIC}')
           AND list_contains(list_transform(topics, lambda t: t.topic), '{schemas.GPS_OLD_TOPIC}')),
admitted AS (SELECT w.path FROM walk w JOIN bag_files f ON f.path = w.path WHERE w.admitted),
raw AS (SELECT DISTINCT dataset, path, seq, topic, ts_ns, frame_id, steering, gps, gear FROM messages
        WHERE path IN (SELECT path FROM admitted)
          AND NOT (topic = '{schemas.GPS_OLD_TOPIC}' AND path IN (SELECT path FROM pref))
          {{topic_filter}}),
clean AS (
  SELECT m.dataset, m.path, m.seq,
         CASE WHEN coalesce(r.remap, false) AND starts_with(topic, '/left_camera/') THEN '/center_camera/' || substr(topic, 14)
              WHEN coalesce(r.remap, false) AND starts_with(topic, '/center_camera/') THEN '/left_camera/' || substr(topic, 16)
              ELSE topic END AS topic,
         m.ts_ns,
         CASE WHEN coalesce(r.remap, false) AND frame_id = 'left_camera' THEN 'center_camera'
              WHEN coalesce(r.remap, false) AND frame_id = 'center_camera' THEN 'left_camera'
              ELSE frame_id END AS frame_id,
         m.steering, m.gps, m.gear
  FROM raw m LEFT JOIN remap r ON r.dataset = m.dataset)
"""

INGEST_MESSAGES_SQL = _CLEAN.replace("{topic_filter}", "") + f"""
SELECT dataset, path, seq, topic, {_KIND} AS kind, CASE WHEN {_KIND} = 'camera' THEN {_SIDE} END AS side,
       ts_ns, frame_id
FROM clean
"""

SCAN_MESSAGES_SQL = _CLEAN.replace(
    f"AND NOT (topic = '{schemas.GPS_OLD_TOPIC}' AND path IN (SELECT path FROM pref))", "").replace("{topic_filter}", f"AND topic IN ({_list(schemas.PROFILES['export'])})") + """
SELECT dataset, path, seq, topic, ts_ns, frame_id FROM clean
"""

WRITE_MANIFESTS_SQL = _ADMIT + ", " + _REMAP.format(
    source="(SELECT path FROM bag_files WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[^/]*\\.bag$'))") + f"""
SELECT w.dataset, w.path,
       CASE WHEN w.dataset = '.' THEN '' ELSE w.dataset || '/' END
         || regexp_replace(regexp_extract(w.path, '([^/]*)$', 1), '\\.[^.]*$', '') || '.yaml' AS file,
       w.start_ns, w.end_ns, b.messages, coalesce(r.remap, false) AS remap
FROM walk w JOIN bag_infos b ON b.path = w.path LEFT JOIN remap r ON r.dataset = w.dataset
WHERE w.admitted
"""

_TABLE_TOPICS = {
    "camera": list(schemas.CAMERA_TOPICS),
    "steering": [schemas.STEERING_TOPIC],
    "gps": list(schemas.GPS_TOPICS),
    "imu": [schemas.IMU_TOPIC],
    "throttle": [schemas.THROTTLE_TOPIC],
    "brake": [schemas.BRAKE_TOPIC],
    "gear": [schemas.GEAR_TOPIC],
}


def _table_rows(source: str, datasets: str, tables) -> str:
    grid = " UNION ALL ".join(f"SELECT '{t}' AS tbl" for t in tables)
    counts = " UNION ALL ".join(
        f"SELECT dataset, '{t}' AS tbl, count(*) AS n FROM {source} WHERE topic IN ({_list(_TABLE_TOPICS[t])}) "
        f"GROUP BY dataset" for t in tables)
    return (f"SELECT d.dataset, g.tbl AS \"table\", CAST(coalesce(c.n, 0) AS BIGINT) AS \"rows\" "
            f"FROM {datasets} d CROSS JOIN ({grid}) g LEFT JOIN ({counts}) c ON c.dataset = d.dataset AND c.tbl = g.tbl")


WRITE_SENSOR_TABLES_SQL = ("WITH m AS (SELECT DISTINCT dataset, path, seq, topic FROM messages) "
                           + _table_rows("m", "(SELECT DISTINCT dataset FROM m)", list(_TABLE_TOPICS)))

DUMP_MESSAGES_ONLY_SQL = (_CLEAN.replace("{topic_filter}", "")
                          + _table_rows("clean", "(SELECT DISTINCT w.dataset FROM walk w JOIN admitted a ON a.path = w.path)",
                                        [t for t in _TABLE_TOPICS if t != "camera"]))

WRITE_INTERPOLATED_SQL = f"""
SELECT dataset, count(*) AS "rows", min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM (SELECT DISTINCT dataset, path, seq, ts_ns FROM messages WHERE topic IN ({_CAMS})) GROUP BY dataset
"""

def _dataset_report() -> str:
    from drivelog.plans.align_sql import gate_over

    clean = _CLEAN.replace("{topic_filter}", f"AND topic IN ({_list(schemas.PROFILES['export'])})")
    prefix = clean.strip()[len("WITH "):] + f", catrows AS ({_CATALOG_SELECT}),"
    return gate_over("clean", prefix) + f""",
kept AS (SELECT k.dataset, count(*) AS kept,
                count(*) FILTER (WHERE sp.ts_ns IS NULL) AS no_prev_steering,
                count(*) FILTER (WHERE gn.ts_ns IS NULL) AS no_next_gps
         FROM (SELECT * FROM gated WHERE kept) k
         ASOF LEFT JOIN steer sp ON k.dataset = sp.dataset AND k.ts_ns > sp.ts_ns
         ASOF LEFT JOIN gps gn ON k.dataset = gn.dataset AND k.ts_ns <= gn.ts_ns
         GROUP BY k.dataset),
handled AS (SELECT dataset, count(*) FILTER (WHERE topic IN ({_CAMS})) AS images,
                   count(*) FILTER (WHERE topic IN ({_list([schemas.STEERING_TOPIC, *schemas.GPS_TOPICS,
                                                           schemas.IMU_TOPIC, schemas.GEAR_TOPIC,
                                                           schemas.THROTTLE_TOPIC, schemas.BRAKE_TOPIC])})) AS messages
            FROM (SELECT DISTINCT dataset, path, seq, topic FROM messages
                  WHERE path IN (SELECT path FROM catrows WHERE status = 'admitted'))
            GROUP BY dataset),
ext AS (SELECT dataset, min(start_ns) AS start_ns, max(end_ns) AS end_ns FROM walk WHERE admitted GROUP BY dataset),
per AS (SELECT dataset, count(*) AS logs, count(*) FILTER (WHERE status = 'admitted') AS admitted,
               count(*) FILTER (WHERE status = 'orphan') AS orphans, count(*) FILTER (WHERE status = 'empty') AS empty
        FROM catrows GROUP BY dataset)
SELECT p.dataset, p.logs, p.admitted, p.orphans, p.empty, e.start_ns, e.end_ns,
       coalesce(h.images, 0) AS images, coalesce(h.messages, 0) AS messages, coalesce(k.kept, 0) AS kept,
       coalesce(k.no_prev_steering, 0) AS no_prev_steering, coalesce(k.no_next_gps, 0) AS no_next_gps
FROM per p LEFT JOIN ext e USING (dataset) LEFT JOIN handled h USING (dataset) LEFT JOIN kept k USING (dataset)
"""


DATASET_REPORT_SQL = _dataset_report()

_PAYLOADS = ("image", "steering", "gps", "imu", "gear", "throttle", "brake", "wheel_speed")
_IMPLIED = " ".join(
    f"WHEN {_KIND} = '{kind}' THEN {col} IS NOT NULL" for kind, col in schemas.PAYLOAD_OF_KIND.items())

VALIDATE_MESSAGES_SQL = f"""
WITH flags AS (
  SELECT path, seq,
         topic IS NULL OR topic NOT IN ({_list(schemas.ALL_TOPICS)}) AS unknown_topic,
         ({' + '.join(f'CAST({c} IS NOT NULL AS INT)' for c in _PAYLOADS)}) <> 1
           OR NOT coalesce(CASE {_IMPLIED} END, false) AS payload_mismatch
  FROM messages),
keys AS (SELECT path, seq, count(*) AS copies,
                count(DISTINCT {{'d': dataset, 't': topic, 'ts': ts_ns, 'r': record_ns, 'f': frame_id,
                                 'i': image, 's': steering, 'g': gps, 'm': imu, 'e': gear, 'th': throttle,
                                 'b': brake, 'w': wheel_speed}}) AS versions
         FROM messages GROUP BY path, seq)
SELECT 'unknown_topic' AS rule, count(*) FILTER (WHERE unknown_topic) AS violations FROM flags
UNION ALL SELECT 'payload_mismatch', count(*) FILTER (WHERE payload_mismatch) FROM flags
UNION ALL SELECT 'duplicate_rows', CAST(sum(copies - 1) AS BIGINT) FROM keys
UNION ALL SELECT 'conflicting_duplicates', count(*) FILTER (WHERE versions > 1) FROM keys
UNION ALL SELECT 'unknown_file', count(DISTINCT path) FROM messages WHERE path NOT IN (SELECT path FROM bag_infos)
"""

ARRIVAL_DELAYS_SQL = f"""
SELECT dataset, kind, count(*) AS messages, min(record_ns - ts_ns) AS min_delay_ns,
       max(record_ns - ts_ns) AS max_delay_ns, avg(record_ns - ts_ns) AS mean_delay_ns,
       count(*) FILTER (WHERE record_ns - ts_ns > 240000000000) AS over_buffer,
       count(*) FILTER (WHERE record_ns - ts_ns < 0) AS negative
FROM (SELECT DISTINCT dataset, path, seq, ts_ns, record_ns, {_KIND} AS kind FROM messages)
WHERE kind IS NOT NULL GROUP BY dataset, kind
"""

STATEMENTS = {
    "arrival_delays": ARRIVAL_DELAYS_SQL,
    "validate_messages": VALIDATE_MESSAGES_SQL,
    "dataset_report": DATASET_REPORT_SQL,
    "ingest_messages": INGEST_MESSAGES_SQL,
    "scan_messages": SCAN_MESSAGES_SQL,
    "write_manifests": WRITE_MANIFESTS_SQL,
    "write_sensor_tables": WRITE_SENSOR_TABLES_SQL,
    "dump_messages_only": DUMP_MESSAGES_ONLY_SQL,
    "write_interpolated": WRITE_INTERPOLATED_SQL,
    "discover_datasets": DISCOVER_DATASETS_SQL,
    "log_catalog": LOG_CATALOG_SQL,
    "drop_empty_logs": DROP_EMPTY_LOGS_SQL,
    "admit_logs": ADMIT_LOGS_SQL,
    "dataset_extent": DATASET_EXTENT_SQL,
    "topic_file_index": TOPIC_FILE_INDEX_SQL,
    "expected_counts": EXPECTED_COUNTS_SQL,
    "catalog_logs": CATALOG_LOGS_SQL,
    "remap_cameras": REMAP_CAMERAS_SQL,
    "prefer_gps_topic": PREFER_GPS_TOPIC_SQL,
    "route_messages": ROUTE_MESSAGES_SQL,
    "filter_topics": FILTER_TOPICS_SQL,
    "union_logs": UNION_LOGS_SQL,
    "union_datasets": UNION_DATASETS_SQL,
    "order_events": ORDER_EVENTS_SQL,
    "shift_clocks": SHIFT_CLOCKS_SQL,
    "time_columns": TIME_COLUMNS_SQL,
    "frame_paths": FRAME_PATHS_SQL,
    "steering_table": STEERING_TABLE_SQL,
    "gps_table": GPS_TABLE_SQL,
    "imu_table": IMU_TABLE_SQL,
    "gear_table": GEAR_TABLE_SQL,
    "throttle_table": THROTTLE_TABLE_SQL,
    "brake_table": BRAKE_TABLE_SQL,
    "dump_counts": DUMP_COUNTS_SQL,
    "assign_split": ASSIGN_SPLIT_SQL,
    "filter_validation_cameras": FILTER_VALIDATION_CAMERAS_SQL,
    "sniff_formats": SNIFF_FORMATS_SQL,
    "project_examples": PROJECT_EXAMPLES_SQL,
    "scan_examples": SCAN_EXAMPLES_SQL,
    "batch_examples": BATCH_EXAMPLES_SQL,
    "limit_examples": LIMIT_EXAMPLES_SQL,
}
