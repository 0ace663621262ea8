"""DuckDB reference implementations of the corpus queries, covering the parts expressible in SQL."""

URL_VERDICTS_SQL = """
    WITH rules (rule_host, rule_path, rule_verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

# Covers only the language model score columns that depend solely on token counts.
ADD_ONE_SCORES_SQL = r"""
    WITH lowered AS (
        SELECT doc_id,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
               xor(list_reduce(
                   flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::TEXT, '')]),
                   lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
                   4294967295), 4294967295) % 7 = 2 AS held_out
        FROM documents),
    tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
        FROM lowered),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY 1),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

PAGE_RECORDS_SQL = r"""
    WITH captures AS (
        SELECT *, sha1(payload) AS digest,
               row_number() OVER copies > 1 AS revisits, first_value(page_id) OVER copies AS first_id
        FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages)
        WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, url))
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + ((('0x' || substr(digest, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) & 31)]
               FOR place IN range(32)], '') AS payload_digest,
           if(revisits, 'revisit', 'response') AS record_type, if(revisits, first_id, NULL) AS refers_to,
           replace(replace(replace(replace(coalesce(nullif(url, ''), 'about:blank'),
               chr(9), '%09'), chr(10), '%0A'), chr(13), '%0D'), ' ', '%20') AS url
    FROM captures"""

IMPORTANCE_SAMPLE_SQL = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS place, *
        FROM (SELECT doc_id, text, false AS wanted FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)),
    words AS (
        SELECT place, wanted, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
        FROM texts),
    hashed AS (
        SELECT word, xor(list_reduce(
            flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR byte IN regexp_extract_all(hex(word), '..')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
            4294967295), 4294967295) % 10000 AS bucket
        FROM (SELECT DISTINCT word FROM words)),
    features AS MATERIALIZED (SELECT place, wanted, bucket FROM words JOIN hashed USING (word)),
    counts AS (
        SELECT bucket, count(*) FILTER (wanted)::DOUBLE AS t, count(*) FILTER (NOT wanted)::DOUBLE AS s
        FROM features GROUP BY 1),
    gains AS (
        SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))
                   AS gain
        FROM counts),
    scored AS (
        SELECT place, doc_id, count(gain) AS n_features,
               coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
               weight + floor(-1000 * ln(-ln(
                   (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
        FROM texts LEFT JOIN features USING (place, wanted) LEFT JOIN gains USING (bucket)
        WHERE NOT wanted GROUP BY 1, 2),
    drawn AS (
        SELECT place, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
        FROM scored WHERE n_features >= 20 AND score IS NOT NULL QUALIFY rank <= count(*) OVER () // 10)
    SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (place)"""

FILTER_INTERACTIONS_SQL = r"""
    WITH RECURSIVE orders (filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
        WHERE NOT contains(filter_order, letter)),
    steps AS (
        SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter, filter_order[:step - 1] AS earlier
        FROM orders, range(1, 6) AS numbers (step) WHERE length(filter_order) = 5),
    texts AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
               regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
        FROM (SELECT doc_id, source, text FROM documents)),
    judged AS (
        SELECT doc_id, part, concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(content, '[A-Z]')) > 5 * length(content), 'C', ''),
            if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')) AS failed
        FROM texts),
    marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY 1),
    outcomes AS (
        SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') != failed AS gone
        FROM judged LEFT JOIN marks USING (doc_id), steps),
    counted AS (
        SELECT part, filter_order, step, letter,
               count(*) FILTER (NOT fails AND NOT gone) AS kept, count(*) FILTER (fails AND NOT gone) AS removed,
               count(*) FILTER (fails AND gone) AS redundant, count(*) FILTER (failed = letter) AS unique_fails,
               count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
               count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
        FROM outcomes GROUP BY ALL)
    SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted"""
