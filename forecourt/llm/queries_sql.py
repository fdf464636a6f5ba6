"""DuckDB equivalents for the parts of the query results that can be expressed in SQL."""

from __future__ import annotations

LICENSE_NAME_PLACES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(words, lambda word, i: {'start': i - 1, 'label': CASE
            WHEN word = 'gnu' AND words[i + 1] = 'general' AND words[i + 2] = 'public'
                 AND words[i + 3] = 'license' THEN 'gpl'
            WHEN word = 'apache' AND words[i + 1] = 'license' THEN 'apache'
            WHEN word = 'cc' AND words[i + 1] = 'by' THEN 'cc-by'
            WHEN word = 'mit' AND words[i + 1] = 'license' THEN 'mit' END}),
        lambda place: place.label IS NOT NULL) AS places
    FROM split)
SELECT doc_id, n_words, len(places) AS n_base,
       places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(
           list_sort(list_distinct(list_transform(places, lambda place: place.label))), ','), '')
           AS base_labels
FROM placed"""
