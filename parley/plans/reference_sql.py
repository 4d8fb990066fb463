"""Reference SQL (DuckDB dialect) for jobs of this package, over the input tables registered
as views under their own names.  Tests compare the Spark jobs with these statements; each
constant is named for what it computes.  They share one prelude of CTEs that rebuilds
the thread, link and conversation tables with plain joins and windows.
"""


def _repair(x: str) -> str:
    # Latin-1 code points -> bytes -> UTF-8, unless the string holds a code point above U+00FF
    # or the bytes are not valid UTF-8.
    return (
        f"(CASE WHEN regexp_matches({x}, '[^\\x00-\\xFF]') THEN {x} ELSE coalesce(try(decode(unhex("
        f"list_aggr(list_transform(string_split({x}, ''), lambda ch: lpad(hex(unicode(ch)), 2, '0')), "
        f"'string_agg', '')))), {x}) END)"
    )


_PATH = "'^([^/]+)/([^/]+)/message_([1-9][0-9]*)\\.json$'"

PRELUDE = f"""
WITH rooted AS (
  SELECT f.*, 'Facebook' AS source,
         substr(f.file_path, length(a.fb_root || '/your_facebook_activity/messages/') + 1) AS rest
  FROM thread_files f JOIN archives a USING (owner_id)
  WHERE a.fb_root IS NOT NULL AND starts_with(f.file_path, a.fb_root || '/your_facebook_activity/messages/')
  UNION ALL
  SELECT f.*, 'Instagram' AS source,
         substr(f.file_path, length(a.ig_root || '/your_instagram_activity/messages/') + 1) AS rest
  FROM thread_files f JOIN archives a USING (owner_id)
  WHERE a.ig_root IS NOT NULL AND starts_with(f.file_path, a.ig_root || '/your_instagram_activity/messages/')
),
loc AS (
  SELECT file_path, owner_id, source, regexp_extract(rest, {_PATH}, 1) AS box,
         regexp_extract(rest, {_PATH}, 2) AS folder, CAST(regexp_extract(rest, {_PATH}, 3) AS INTEGER) AS part,
         title, is_still_participant, participants, modified_at
  FROM rooted
  WHERE regexp_matches(rest, {_PATH})
    AND ((source = 'Facebook' AND regexp_extract(rest, {_PATH}, 1) IN ('inbox', 'archived_threads'))
      OR (source = 'Instagram' AND regexp_extract(rest, {_PATH}, 1) = 'inbox'))
),
threads AS (SELECT owner_id, source, box, folder, CAST(count(*) AS INTEGER) AS n_files FROM loc GROUP BY ALL),
meta0 AS (
  SELECT owner_id, source, box, folder,
         arg_max({{'t': title, 'a': is_still_participant, 'p': participants}}, part) AS m
  FROM loc GROUP BY ALL
),
meta AS (
  SELECT owner_id, source, box, folder, {_repair("m.t")} AS title, m.a AS is_active,
         list_filter(list_transform(m.p, lambda q: {_repair("q.name")}), lambda n: n IS NOT NULL) AS participants
  FROM meta0
),
raw AS (SELECT DISTINCT ON (file_path, msg_seq) * FROM export_messages),
msgs AS (
  SELECT l.owner_id, l.source, l.box, l.folder, l.part, r.msg_seq, r.timestamp_ms,
         {_repair("r.sender_name")} AS sender, {_repair("r.content")} AS text,
         r.type, r.share, r.sticker, r.gifs, r.photos, r.videos, r.files, r.audio_files, r.call_duration, r.reactions,
         timezone(coalesce(a.tz, 'UTC'), timezone('UTC', make_timestamp(r.timestamp_ms * 1000))) AS local_ts
  FROM raw r JOIN loc l USING (file_path) LEFT JOIN archives a ON a.owner_id = l.owner_id
),
keys AS (SELECT *, regexp_replace(folder, '_[0-9]+', '', 'g') AS name_key FROM threads),
both_roots AS (SELECT owner_id FROM archives WHERE fb_root IS NOT NULL AND ig_root IS NOT NULL),
matches AS (
  SELECT coalesce(f.owner_id, i.owner_id) AS owner_id, f.folder AS fb_path, f.name_key AS fb_name,
         i.folder AS ig_path, i.name_key AS ig_name
  FROM (SELECT * FROM keys WHERE source = 'Facebook' AND box = 'inbox' AND owner_id IN (SELECT owner_id FROM both_roots)) f
  FULL OUTER JOIN (SELECT * FROM keys WHERE source = 'Instagram' AND owner_id IN (SELECT owner_id FROM both_roots)) i
    ON f.owner_id = i.owner_id AND f.name_key = i.name_key
),
sheet AS (SELECT DISTINCT owner_id, fb_path, fb_name, ig_path, ig_name FROM link_overrides),
links AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM sheet
    UNION ALL
    SELECT * FROM matches WHERE owner_id NOT IN (SELECT owner_id FROM sheet)
  ) WHERE fb_path IS NOT NULL AND ig_path IS NOT NULL
),
cands AS (
  SELECT DISTINCT c.owner_id, c.fb_path, c.ig_path FROM links c
  WHERE EXISTS (SELECT 1 FROM threads t WHERE t.owner_id = c.owner_id AND t.source = 'Facebook' AND t.folder = c.fb_path)
    AND EXISTS (SELECT 1 FROM threads t WHERE t.owner_id = c.owner_id AND t.source = 'Instagram' AND t.folder = c.ig_path)
),
accepted AS (
  SELECT * FROM cands c
  WHERE (SELECT count(*) FROM cands d WHERE d.owner_id = c.owner_id AND d.fb_path = c.fb_path) = 1
    AND (SELECT count(*) FROM cands d WHERE d.owner_id = c.owner_id AND d.ig_path = c.ig_path) = 1
),
resolved AS (
  SELECT t.owner_id, t.box, t.folder, a.ig_path AS ig_folder, 'Facebook/' || t.box || '/' || t.folder AS convo_id
  FROM threads t LEFT JOIN accepted a ON a.owner_id = t.owner_id AND a.fb_path = t.folder
  WHERE t.source = 'Facebook'
),
ig_taken AS (SELECT owner_id, ig_folder AS folder, min(convo_id) AS convo_id FROM resolved WHERE ig_folder IS NOT NULL GROUP BY ALL),
tlinks AS (
  SELECT t.owner_id, t.source, t.box, t.folder, 'Facebook/' || t.box || '/' || t.folder AS convo_id,
         (r.ig_folder IS NOT NULL) AS linked
  FROM threads t JOIN resolved r ON r.owner_id = t.owner_id AND r.box = t.box AND r.folder = t.folder
  WHERE t.source = 'Facebook'
  UNION ALL
  SELECT t.owner_id, t.source, t.box, t.folder, coalesce(g.convo_id, 'Instagram/inbox/' || t.folder),
         (g.convo_id IS NOT NULL)
  FROM threads t LEFT JOIN ig_taken g ON g.owner_id = t.owner_id AND g.folder = t.folder
  WHERE t.source = 'Instagram'
),
members AS (
  SELECT owner_id, source, box, folder, member, bool_or(s) AS is_sender, bool_or(l) AS is_listed FROM (
    SELECT owner_id, source, box, folder, sender AS member, true AS s, false AS l FROM msgs
    UNION ALL
    SELECT owner_id, source, box, folder, unnest(participants) AS member, false, true FROM meta
  ) WHERE member IS NOT NULL GROUP BY ALL
),
two AS (
  SELECT m.owner_id, m.source, t.convo_id, list(m.member) AS names
  FROM members m JOIN tlinks t USING (owner_id, source, box, folder)
  WHERE t.linked GROUP BY m.owner_id, m.source, m.box, m.folder, t.convo_id HAVING count(*) = 2
),
aliases AS (
  SELECT f.owner_id, f.convo_id,
         list_filter(i.names, lambda x: NOT list_contains(f.names, x))[1] AS alias_from,
         list_filter(f.names, lambda x: NOT list_contains(i.names, x))[1] AS alias_to
  FROM (SELECT * FROM two WHERE source = 'Facebook') f JOIN (SELECT * FROM two WHERE source = 'Instagram') i
    USING (owner_id, convo_id)
  WHERE len(list_filter(i.names, lambda x: NOT list_contains(f.names, x))) = 1
    AND len(list_filter(f.names, lambda x: NOT list_contains(i.names, x))) = 1
),
rc AS (
  SELECT m.*, t.convo_id, t.linked,
         CASE WHEN m.source = 'Instagram' AND m.sender = al.alias_from THEN al.alias_to ELSE m.sender END AS rsender
  FROM msgs m JOIN tlinks t USING (owner_id, source, box, folder) LEFT JOIN aliases al USING (owner_id, convo_id)
),
ul AS (SELECT owner_id, convo_id, count(*) AS msg_count FROM rc GROUP BY ALL HAVING bool_or(rsender = '')),
ulab AS (
  SELECT owner_id, convo_id, CAST(msg_count AS BIGINT) AS msg_count,
         CASE WHEN msg_count > 2 THEN 'Unknown Person #' ||
              row_number() OVER (PARTITION BY owner_id, msg_count > 2 ORDER BY convo_id) END AS label
  FROM ul
),
cm AS (
  SELECT rc.*, CASE WHEN rc.rsender = '' AND u.label IS NOT NULL THEN u.label ELSE rc.rsender END AS sender_name,
         row_number() OVER (PARTITION BY rc.owner_id, rc.convo_id
                            ORDER BY rc.timestamp_ms ASC NULLS LAST, rc.source, rc.part, rc.msg_seq) AS msg_order
  FROM rc LEFT JOIN ulab u USING (owner_id, convo_id)
),
per_sender AS (SELECT owner_id, convo_id, sender_name, count(*) AS n, min(msg_order) AS fo FROM cm GROUP BY ALL),
ct AS (
  SELECT owner_id, convo_id, CAST(sum(n) AS BIGINT) AS msg_count,
         coalesce(list(sender_name ORDER BY fo) FILTER (WHERE sender_name IS NOT NULL AND sender_name <> ''), []) AS speakers,
         count(sender_name) > 2 AS is_group
  FROM per_sender GROUP BY ALL HAVING sum(n) >= 2
),
tcount AS (SELECT owner_id, source, box, folder, count(*) AS n FROM msgs GROUP BY ALL),
merged AS (
  SELECT t.owner_id, t.convo_id, CAST(count(*) AS INTEGER) AS n_threads, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_messages,
         bool_or(m.is_active) AS is_active,
         max(CASE WHEN t.source = 'Facebook' THEN m.title END) AS fbt,
         max(CASE WHEN t.source = 'Instagram' THEN m.title END) AS igt
  FROM tlinks t LEFT JOIN tcount c USING (owner_id, source, box, folder) LEFT JOIN meta m USING (owner_id, source, box, folder)
  GROUP BY ALL
),
titled AS (
  SELECT *, CASE WHEN length(fbt) > 0 THEN fbt WHEN igt IS NOT NULL THEN igt ELSE fbt END AS title FROM merged
),
named AS (
  SELECT ct.*, a.owner_name,
         CASE WHEN coalesce(ti.title, '') = ''
              THEN array_to_string(list_filter(ct.speakers, lambda s: s IS DISTINCT FROM a.owner_name), ', ')
              ELSE ti.title END AS convo_name,
         coalesce(ti.title, '') = '' AS untitled
  FROM ct LEFT JOIN titled ti USING (owner_id, convo_id) LEFT JOIN archives a USING (owner_id)
),
kept AS (SELECT * FROM cm WHERE (owner_id, convo_id) IN (SELECT (owner_id, convo_id) FROM ct))
"""

TEXT_LENGTHS_SQL = f"""
SELECT file_path, msg_seq, CAST(coalesce(length({_repair("content")}), 0) AS INTEGER) AS text_len
FROM (SELECT DISTINCT ON (file_path, msg_seq) * FROM export_messages)
"""

MEDIA_COUNTS_SQL = """
SELECT file_path, msg_seq,
       CAST(coalesce(len(photos), 0) AS INTEGER) AS photos, CAST(coalesce(len(videos), 0) AS INTEGER) AS videos,
       CAST(coalesce(len(audio_files), 0) AS INTEGER) AS audio_files, CAST(coalesce(len(files), 0) AS INTEGER) AS files,
       gifs IS NOT NULL AS gif_list
FROM (SELECT DISTINCT ON (file_path, msg_seq) * FROM export_messages)
"""

CALL_FLAGS_SQL = """
SELECT file_path, msg_seq, coalesce(call_duration > 0, false) AS call, coalesce(call_duration = 0, false) AS missed_call
FROM (SELECT DISTINCT ON (file_path, msg_seq) * FROM export_messages)
"""

LOCAL_HOURS_SQL = """
SELECT e.file_path, e.msg_seq,
       CAST(hour(timezone(coalesce(a.tz, 'UTC'), timezone('UTC', make_timestamp(e.timestamp_ms * 1000)))) AS INTEGER) AS hour
FROM (SELECT DISTINCT ON (file_path, msg_seq) * FROM export_messages) e LEFT JOIN archives a USING (owner_id)
"""

THREADS_SQL = PRELUDE + "SELECT * FROM threads"

THREAD_META_SQL = PRELUDE + "SELECT * FROM meta"

THREAD_NAME_KEYS_SQL = PRELUDE + "SELECT owner_id, source, box, folder, name_key FROM keys"

MATCHED_THREADS_SQL = PRELUDE + "SELECT * FROM matches"

LINK_CANDIDATES_SQL = PRELUDE + "SELECT owner_id, fb_path, fb_name, ig_path, ig_name FROM links"

RESOLVED_LINKS_SQL = PRELUDE + "SELECT * FROM resolved"

UNLINKED_THREADS_SQL = PRELUDE + """
SELECT t.owner_id, t.folder, 'Instagram/inbox/' || t.folder AS convo_id FROM threads t
WHERE t.source = 'Instagram' AND NOT EXISTS (SELECT 1 FROM resolved r WHERE r.owner_id = t.owner_id AND r.ig_folder = t.folder)
"""

THREAD_LINKS_SQL = PRELUDE + "SELECT * FROM tlinks"

THREAD_MEMBERS_SQL = PRELUDE + "SELECT * FROM members"

MERGED_PLATFORMS_SQL = PRELUDE + "SELECT owner_id, convo_id, n_threads, n_messages, is_active, title FROM titled"

UNKNOWN_SENDER_LABELS_SQL = PRELUDE + "SELECT * FROM ulab"

CONVERSATION_TABLE_SQL = PRELUDE + """
SELECT ct.owner_id, ct.convo_id, ct.msg_count, s.start_time, ct.speakers, ct.is_group
FROM ct JOIN (
  SELECT owner_id, convo_id, timezone('UTC', make_timestamp(min(timestamp_ms) * 1000)) AS start_time FROM cm GROUP BY ALL
) s USING (owner_id, convo_id)
"""

FALLBACK_TITLES_SQL = PRELUDE + "SELECT owner_id, convo_id, convo_name, untitled FROM named"

DISPLAY_LABELS_SQL = PRELUDE + """
SELECT owner_id, convo_id,
       CASE WHEN length(convo_name) < 32 THEN convo_name ELSE substr(convo_name, 1, 32) || ' ...' END AS label
FROM named
"""

NAME_GENDERS_SQL = PRELUDE + """
, scored AS (
  SELECT n.owner_id, n.convo_id, coalesce(a.pgf, b.pgf) AS pgf FROM named n
  LEFT JOIN name_scores a ON a.name = lower(n.convo_name)
  LEFT JOIN name_scores b ON b.name = split_part(lower(n.convo_name), ' ', 1)
)
SELECT owner_id, convo_id, pgf,
       CASE WHEN pgf < 0.15 THEN 'Male' WHEN pgf > 0.85 THEN 'Female' ELSE 'Uncertain' END AS name_gender
FROM scored
"""

MESSAGE_ORDER_SQL = PRELUDE + """
SELECT owner_id, convo_id, source, box, folder, part, msg_seq, timestamp_ms, CAST(msg_order AS INTEGER) AS msg_order FROM cm
"""

SPEAKER_SUMMARY_SQL = PRELUDE + """
SELECT owner_id, convo_id, sender_name, count(*) AS msg_count,
       count(share.link) AS links, count(sticker.uri) AS stickers, count(gifs) AS gif_msgs,
       CAST(sum(coalesce(length(text), 0)) AS BIGINT) AS chars,
       CAST(sum(coalesce(len(photos), 0)) AS BIGINT) AS photos, CAST(sum(coalesce(len(videos), 0)) AS BIGINT) AS videos,
       CAST(sum(coalesce(len(files), 0)) AS BIGINT) AS files, CAST(sum(coalesce(len(audio_files), 0)) AS BIGINT) AS audio_files,
       count(*) FILTER (WHERE call_duration > 0) AS calls, count(*) FILTER (WHERE call_duration = 0) AS missed_calls,
       coalesce(round_even(sum(call_duration) / 60.0, 1), 0.0) AS call_minutes
FROM kept GROUP BY ALL
"""

_REPORTABLE = "(SELECT owner_id, convo_id FROM ct WHERE msg_count >= 50 AND len(speakers) >= 2)"

HOURLY_PROFILE_SQL = PRELUDE + f"""
, s AS (SELECT DISTINCT owner_id, convo_id, sender_name FROM kept WHERE (owner_id, convo_id) IN (SELECT (owner_id, convo_id) FROM {_REPORTABLE})),
h AS (SELECT * FROM range(24) r(hour)),
c AS (SELECT owner_id, convo_id, sender_name, hour(local_ts) AS hour, count(*) AS n FROM kept WHERE local_ts IS NOT NULL GROUP BY ALL)
SELECT s.owner_id, s.convo_id, s.sender_name, CAST(h.hour AS INTEGER) AS hour, h.hour || ':00' AS hour_label,
       CAST(coalesce(c.n, 0) AS BIGINT) AS msg_count
FROM s CROSS JOIN h LEFT JOIN c ON c.owner_id = s.owner_id AND c.convo_id = s.convo_id
  AND c.sender_name IS NOT DISTINCT FROM s.sender_name AND c.hour = h.hour
"""

CHAR_RATIOS_SQL = PRELUDE + """
, per AS (
  SELECT k.owner_id, k.convo_id,
         CAST(coalesce(sum(coalesce(length(k.text), 0)) FILTER (WHERE k.sender_name = a.owner_name), 0) AS BIGINT) AS owner_chars,
         CAST(coalesce(sum(coalesce(length(k.text), 0)) FILTER (WHERE k.sender_name IS DISTINCT FROM a.owner_name), 0) AS BIGINT) AS others_chars
  FROM kept k JOIN archives a USING (owner_id) GROUP BY ALL
)
SELECT n.owner_id, n.convo_id, n.convo_name, p.owner_chars, p.others_chars, CAST(len(n.speakers) AS INTEGER) AS speakers,
       CASE WHEN p.owner_chars * (len(n.speakers) - 1) <> 0
            THEN p.others_chars / (p.owner_chars * (len(n.speakers) - 1)) END AS ratio
FROM named n JOIN per p USING (owner_id, convo_id)
WHERE list_contains(n.speakers, n.owner_name) AND n.msg_count > 200 * len(n.speakers) AND NOT n.is_group
"""

TOP_BY_MESSAGE_COUNT_SQL = PRELUDE + """
SELECT * FROM (
  SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY msg_count DESC, convo_id) AS INTEGER) AS rank,
         convo_id, convo_name, msg_count FROM named
) WHERE rank <= 100
"""

BUSIEST_CONVERSATIONS_SQL = PRELUDE + """
, top AS (
  SELECT * FROM (
    SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY msg_count DESC, convo_id) AS INTEGER) AS rank,
           convo_id, convo_name, msg_count FROM named
  ) WHERE rank <= 100
),
per AS (
  SELECT k.owner_id, k.convo_id,
         coalesce(sum(coalesce(length(k.text), 0)) FILTER (WHERE k.sender_name = a.owner_name), 0) AS oc,
         coalesce(sum(coalesce(length(k.text), 0)) FILTER (WHERE k.sender_name IS DISTINCT FROM a.owner_name), 0) AS xc
  FROM kept k JOIN archives a USING (owner_id) GROUP BY ALL
),
ratios AS (
  SELECT n.owner_id, n.convo_id, CASE WHEN p.oc * (len(n.speakers) - 1) <> 0 THEN p.xc / (p.oc * (len(n.speakers) - 1)) END AS ratio
  FROM named n JOIN per p USING (owner_id, convo_id)
  WHERE list_contains(n.speakers, n.owner_name) AND n.msg_count > 200 * len(n.speakers) AND NOT n.is_group
)
SELECT t.owner_id, t.rank, t.convo_id, t.convo_name, t.msg_count, r.ratio FROM top t LEFT JOIN ratios r USING (owner_id, convo_id)
"""

WEEKLY_TIMELINE_SQL = PRELUDE + f"""
, w AS (
  SELECT owner_id, convo_id, sender_name,
         CAST(date_trunc('week', local_ts) AS DATE) + 6 AS week_end, sum(coalesce(length(text), 0)) AS chars
  FROM kept WHERE local_ts IS NOT NULL
    AND (owner_id, convo_id) IN (SELECT (owner_id, convo_id) FROM {_REPORTABLE}) GROUP BY ALL
),
span AS (SELECT owner_id, convo_id, sender_name, min(week_end) AS a, max(week_end) AS b FROM w GROUP BY ALL),
grid AS (SELECT owner_id, convo_id, sender_name, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_end FROM span)
SELECT g.owner_id, g.convo_id, g.sender_name, g.week_end, CAST(coalesce(w.chars, 0) AS BIGINT) AS chars
FROM grid g LEFT JOIN w ON w.owner_id = g.owner_id AND w.convo_id = g.convo_id
  AND w.sender_name IS NOT DISTINCT FROM g.sender_name AND w.week_end = g.week_end
"""


def _period_volume(days: int) -> str:
    return f"""
, pk AS (
  SELECT owner_id, convo_id, CAST(floor((CAST(local_ts AS DATE) - DATE '1970-01-01') / {days}) AS BIGINT) AS k,
         coalesce(length(text), 0) AS tl
  FROM kept WHERE local_ts IS NOT NULL
),
ps AS (SELECT owner_id, convo_id, k, count(*) AS n, sum(tl) AS chars FROM pk GROUP BY ALL),
span AS (SELECT owner_id, convo_id, min(k) AS a, max(k) AS b FROM ps GROUP BY ALL HAVING sum(n) >= 100),
grid AS (SELECT owner_id, convo_id, unnest(generate_series(a, b)) AS k FROM span),
volume AS (
  SELECT g.owner_id, g.convo_id, TIMESTAMP '1970-01-01' + to_days(CAST((g.k + 1) * {days} AS INTEGER)) AS period_end,
         CAST(coalesce(ps.chars, 0) AS BIGINT) AS chars
  FROM grid g LEFT JOIN ps USING (owner_id, convo_id, k)
),
labels AS (
  SELECT owner_id, convo_id,
         CASE WHEN length(convo_name) < 32 THEN convo_name ELSE substr(convo_name, 1, 32) || ' ...' END AS label
  FROM named
),
axis AS (SELECT DISTINCT owner_id, period_end FROM volume),
matrix AS (
  SELECT c.owner_id, c.convo_id, l.label, x.period_end, CAST(coalesce(v.chars, 0) AS BIGINT) AS chars
  FROM (SELECT DISTINCT owner_id, convo_id FROM volume) c JOIN axis x USING (owner_id)
  LEFT JOIN volume v ON v.owner_id = c.owner_id AND v.convo_id = c.convo_id AND v.period_end = x.period_end
  LEFT JOIN labels l ON l.owner_id = c.owner_id AND l.convo_id = c.convo_id
),
board AS (
  SELECT * FROM (
    SELECT owner_id, period_end, CAST(row_number() OVER (PARTITION BY owner_id, period_end ORDER BY chars DESC, convo_id) AS INTEGER) AS rank,
           convo_id, label, chars FROM matrix
  ) WHERE rank <= 8
)
"""


PERIOD_VOLUME_SQL = PRELUDE + _period_volume(14) + "SELECT * FROM volume"

PERIOD_MATRIX_SQL = PRELUDE + _period_volume(14) + "SELECT owner_id, convo_id, label, period_end, chars FROM matrix"

PERIOD_LEADERBOARD_SQL = PRELUDE + _period_volume(30) + "SELECT * FROM board"

PERIOD_CONCENTRATION_SQL = PRELUDE + _period_volume(30) + """
SELECT m.owner_id, m.period_end, CAST(coalesce(b.top_chars, 0) AS BIGINT) AS top_chars, CAST(m.all_chars AS BIGINT) AS all_chars,
       CASE WHEN m.all_chars <> 0 THEN b.top_chars / m.all_chars END AS top_share, b.median_shown
FROM (SELECT owner_id, period_end, sum(chars) AS all_chars FROM matrix GROUP BY ALL) m
LEFT JOIN (SELECT owner_id, period_end, sum(chars) AS top_chars, CAST(median(chars) AS DOUBLE) AS median_shown FROM board GROUP BY ALL) b
  USING (owner_id, period_end)
"""

FILTERED_CONVERSATIONS_SQL = PRELUDE + """
SELECT owner_id, convo_id, convo_name, msg_count, speakers, is_group FROM named WHERE msg_count >= 50 AND len(speakers) >= 2
"""

EXPORT_DEFECTS_SQL = """
WITH rows AS (
  SELECT e.file_path, e.msg_seq, any_value(e.owner_id) AS owner_id, count(*) AS copies,
         any_value(e.timestamp_ms) AS ts, any_value(e.type) AS type
  FROM export_messages e GROUP BY e.file_path, e.msg_seq
),
r AS (SELECT rows.*, f.modified_at FROM rows LEFT JOIN thread_files f USING (file_path))
SELECT owner_id, CAST(NULL AS VARCHAR) AS file_path, CAST(NULL AS INTEGER) AS msg_seq, 'no_root' AS problem, CAST(1 AS BIGINT) AS n
FROM archives WHERE fb_root IS NULL AND ig_root IS NULL
UNION ALL
SELECT owner_id, file_path, CAST(NULL AS INTEGER), 'empty_file', 1 FROM thread_files
WHERE file_path NOT IN (SELECT file_path FROM export_messages)
UNION ALL SELECT owner_id, file_path, msg_seq, 'repeated_row', copies FROM r WHERE copies > 1
UNION ALL SELECT owner_id, file_path, msg_seq, 'null_timestamp', 1 FROM r WHERE ts IS NULL
UNION ALL SELECT owner_id, file_path, msg_seq, 'bad_timestamp', 1 FROM r
  WHERE ts IS NOT NULL AND (ts <= 0 OR (modified_at IS NOT NULL AND ts > epoch_ms(modified_at)))
UNION ALL SELECT owner_id, file_path, msg_seq, 'unknown_type', 1 FROM r
  WHERE type IS NULL OR type NOT IN ('Generic', 'Share', 'Call', 'Unsubscribe')
"""

_RAW = "(SELECT DISTINCT ON (file_path, msg_seq) * FROM export_messages)"

REPAIRED_TEXT_SQL = f"""
SELECT file_path, msg_seq, sender_name AS sender_raw, {_repair("sender_name")} AS sender_name,
       content AS content_raw, {_repair("content")} AS text
FROM {_RAW}
"""

LOCAL_TIMES_SQL = f"""
SELECT e.file_path, e.msg_seq, e.owner_id, timezone('UTC', make_timestamp(e.timestamp_ms * 1000)) AS ts,
       timezone(coalesce(a.tz, 'UTC'), timezone('UTC', make_timestamp(e.timestamp_ms * 1000))) AS local_ts
FROM {_RAW} e LEFT JOIN archives a USING (owner_id)
"""

LINK_SHEET_SQL = "SELECT DISTINCT owner_id, fb_path, fb_name, ig_path, ig_name FROM link_overrides"

NORMALISED_FIELDS_SQL = PRELUDE + """
SELECT owner_id, source, box, folder, part, msg_seq, text, type AS major_type, share.link AS share_link,
       share.share_text AS share_text, sticker.uri AS sticker_path,
       CAST(coalesce(len(photos), 0) AS INTEGER) AS photos, CAST(coalesce(len(videos), 0) AS INTEGER) AS videos,
       CAST(coalesce(len(audio_files), 0) AS INTEGER) AS audio_files, CAST(coalesce(len(files), 0) AS INTEGER) AS files,
       gifs, call_duration, coalesce(call_duration = 0, false) AS missed_call, coalesce(call_duration > 0, false) AS call,
       CAST(coalesce(length(text), 0) AS INTEGER) AS text_len
FROM msgs
"""

_REACTIONS_SQL = PRELUDE + f"""
, r AS (
  SELECT k.owner_id, k.source, k.box, k.folder, k.part, k.msg_seq, k.convo_id, k.sender_name, k.source AS src,
         unnest(k.reactions) AS x, unnest(generate_series(1, len(k.reactions))) AS pos, al.alias_from, al.alias_to
  FROM {{messages}} k LEFT JOIN aliases al USING (owner_id, convo_id)
  WHERE len(k.reactions) > 0
),
named_r AS (
  SELECT *, {_repair("x.actor")} AS actor0, {_repair("x.reaction")} AS reaction0 FROM r WHERE x.actor IS NOT NULL
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY owner_id, source, box, folder, part, msg_seq, actor0 ORDER BY pos DESC) AS rn
  FROM named_r
)
SELECT owner_id, source, box, folder, part, msg_seq, convo_id, sender_name,
       CASE WHEN src = 'Instagram' AND actor0 = alias_from THEN alias_to ELSE actor0 END AS actor, reaction0 AS reaction
FROM last WHERE rn = 1
"""

EXPLODED_REACTIONS_SQL = _REACTIONS_SQL.replace("{messages}", "cm")

REACTION_COUNTS_SQL = f"""
WITH e AS ({_REACTIONS_SQL.replace("{messages}", "kept")})
SELECT owner_id, convo_id, sender_name, actor, count(*) AS n_reacted FROM e GROUP BY ALL
"""

_DOCS = """
, elig AS (SELECT owner_id, convo_id FROM named WHERE list_contains(speakers, owner_name) AND msg_count >= 100),
tx AS (
  SELECT k.* FROM kept k
  WHERE (k.owner_id, k.convo_id) IN (SELECT (owner_id, convo_id) FROM elig)
    AND k.text IS NOT NULL AND k.text <> '' AND k.local_ts IS NOT NULL
),
anchor AS (
  SELECT owner_id, convo_id, sender_name, CAST(arg_min(local_ts, msg_order) AS DATE) AS a FROM tx GROUP BY ALL
),
periods AS (
  SELECT tx.*, CAST(an.a + CAST(floor((CAST(tx.local_ts AS DATE) - an.a) / 7) * 7 AS INTEGER) AS TIMESTAMP) AS period_start
  FROM tx JOIN anchor an ON an.owner_id = tx.owner_id AND an.convo_id = tx.convo_id
    AND an.sender_name IS NOT DISTINCT FROM tx.sender_name
),
docs AS (
  SELECT * FROM (
    SELECT owner_id, convo_id, sender_name, period_start, string_agg(text, ' ' ORDER BY msg_order) AS text
    FROM periods GROUP BY ALL
  ) WHERE length(text) >= 500
),
marked AS (
  SELECT d.*, coalesce(d.sender_name = a.owner_name, false) AS is_owner FROM docs d JOIN archives a USING (owner_id)
),
gated AS (
  SELECT m.*, o.k < 5 AS exclude_convo FROM marked m
  JOIN (SELECT owner_id, convo_id, count(*) FILTER (WHERE is_owner) AS k FROM marked GROUP BY ALL) o USING (owner_id, convo_id)
  WHERE o.k > 0 AND (m.is_owner OR o.k >= 5)
)
"""

PERIOD_DOCUMENTS_SQL = PRELUDE + _DOCS + """
SELECT owner_id, convo_id, sender_name, period_start, text, CAST(length(text) AS INTEGER) AS text_len FROM docs
"""

SENTIMENT_ELIGIBILITY_SQL = PRELUDE + _DOCS + """
SELECT owner_id, convo_id, sender_name, period_start, CAST(length(text) AS INTEGER) AS text_len, is_owner, exclude_convo
FROM gated
"""

SPLIT_OWNER_OTHERS_SQL = PRELUDE + _DOCS + """
SELECT g.owner_id, g.convo_id, g.sender_name, g.period_start, CASE WHEN g.sender_name = a.owner_name THEN 'owner' ELSE 'others' END AS side
FROM gated g JOIN archives a USING (owner_id) JOIN ct USING (owner_id, convo_id)
WHERE NOT ct.is_group AND NOT g.exclude_convo
"""

RANK_BY_CHAR_RATIO_SQL = f"""
WITH r AS ({CHAR_RATIOS_SQL})
SELECT * FROM (
  SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY ratio DESC, convo_id) AS INTEGER) AS rank,
         convo_id, convo_name, ratio
  FROM r WHERE ratio IS NOT NULL
) WHERE rank <= 100
"""

CHAR_RATIO_EXTREMES_SQL = f"""
WITH r AS ({CHAR_RATIOS_SQL}),
k AS (
  SELECT owner_id, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY ratio, convo_id) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY owner_id) AS total, convo_id, convo_name, ratio
  FROM r WHERE ratio IS NOT NULL
)
SELECT owner_id, rank, convo_id, convo_name, ratio FROM k WHERE rank <= 20 OR rank > total - 20
"""

INTERPOLATED_FRAMES_SQL = PRELUDE + _period_volume(30) + """
, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id, period_end ORDER BY chars DESC, convo_id) AS DOUBLE) AS rank FROM matrix
),
nxt AS (
  SELECT *, lead(period_end) OVER w AS q, lead(chars) OVER w AS c1, lead(rank) OVER w AS r1
  FROM ranked WINDOW w AS (PARTITION BY owner_id, convo_id ORDER BY period_end)
),
steps AS (SELECT nxt.*, unnest(generate_series(0, CASE WHEN q IS NULL THEN 0 ELSE 9 END)) AS step FROM nxt)
SELECT owner_id, convo_id, period_end, CAST(step AS INTEGER) AS step,
       CASE WHEN q IS NULL THEN period_end ELSE period_end + (q - period_end) * step / 10 END AS frame_time,
       CASE WHEN q IS NULL THEN CAST(chars AS DOUBLE) ELSE chars + (c1 - chars) * step / 10.0 END AS chars,
       CASE WHEN q IS NULL THEN rank ELSE rank + (r1 - rank) * step / 10.0 END AS rank
FROM steps
"""

REPLY_BEHAVIOUR_SQL = PRELUDE + """
, o AS (
  SELECT owner_id, convo_id, sender_name, timestamp_ms - lag(timestamp_ms) OVER w AS wait, lag(sender_name) OVER w AS previous
  FROM kept WHERE timestamp_ms IS NOT NULL WINDOW w AS (PARTITION BY owner_id, convo_id ORDER BY msg_order)
),
f AS (SELECT *, wait IS NULL OR wait > 12 * 3600000 AS starts FROM o),
g AS (SELECT *, NOT starts AND sender_name IS DISTINCT FROM previous AS reply FROM f)
SELECT owner_id, convo_id, sender_name, count(*) AS msg_count, count(*) FILTER (WHERE starts) AS sessions_started,
       count(*) FILTER (WHERE reply) AS replies, median(wait) FILTER (WHERE reply) / 1000.0 AS median_reply_s
FROM g GROUP BY ALL
"""

CHARACTERISTIC_WORDS_SQL = PRELUDE + f"""
, w AS (
  SELECT owner_id, convo_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS word FROM kept
  WHERE (owner_id, convo_id) IN (SELECT (owner_id, convo_id) FROM {_REPORTABLE})
),
u AS (SELECT owner_id, convo_id, word, count(*) AS uses FROM w GROUP BY ALL),
c AS (SELECT owner_id, word, count(*) AS found FROM u GROUP BY ALL),
t AS (SELECT owner_id, count(*) AS total FROM {_REPORTABLE} GROUP BY ALL),
s AS (SELECT owner_id, convo_id, word, uses, round(uses * ln(total / found), 6) AS score FROM u JOIN c USING (owner_id, word) JOIN t USING (owner_id)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY owner_id, convo_id ORDER BY score DESC, uses DESC, word) AS n
  FROM s WHERE score > 0
)
SELECT owner_id, convo_id, CAST(n AS INTEGER) AS rank, word, uses, score FROM r WHERE n <= 20
"""
