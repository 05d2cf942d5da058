"""DuckDB reference queries for the URL and comment page jobs."""

from threadmood.plans.inputs_sql import COMMENTS, VISITS

_PAGES = """(
    SELECT *,
        nullif(document ->> '$.nextPageToken', '') AS next_token,
        document -> '$.items[*]' AS items,
        row_number() OVER (
            PARTITION BY video_id, page_token ORDER BY fetched_at DESC, page_id DESC
        ) = 1 AS is_latest
    FROM (SELECT *, if(json_valid(body), body, 'null')::json AS document FROM comment_pages)
    WHERE json_type(document) = 'OBJECT'
)"""

# Recursively follow pagination tokens from each first page, emitting one row per page.
_PAGE_CHAINS = f"""(
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT page_id, video_id, page_token, next_token, is_latest, len(items) AS n_items,
            json_exists(document, '$.error') AS has_error
        FROM {_PAGES}
    ),
    walk AS (
        SELECT *, page_id AS first_page_id, is_latest AS is_latest_fetch, 0::bigint AS held,
            [page_token] AS used
        FROM links
        WHERE page_token = ''
        UNION ALL
        SELECT links.*, first_page_id, is_latest_fetch, held + walk.n_items,
            list_append(used, links.page_token)
        FROM walk
        JOIN links ON links.video_id = walk.video_id AND links.page_token = walk.next_token
        WHERE links.is_latest AND NOT list_contains(used, links.page_token)
    )
    FROM walk
)"""

EXTRACT_VIDEO_IDS = (
    f"SELECT visit_id, video_id, video_id IS NOT NULL AS is_valid FROM {VISITS}"
)

_COMMENT_SNIPPET_PATH = "$.snippet.topLevelComment.snippet"

UNNEST_COMMENT_PAGES = f"""
SELECT page_id, item_no::int AS item_no, video_id,
    item ->> '$.id' AS comment_id,
    item ->> '{_COMMENT_SNIPPET_PATH}.textOriginal' AS comment_text,
    item ->> '{_COMMENT_SNIPPET_PATH}.publishedAt' AS published_at,
    coalesce(nullif(item ->> '{_COMMENT_SNIPPET_PATH}.authorChannelId.value', ''), 'Unknown') AS author_id
FROM (
    SELECT page_id, video_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM {_PAGES}
)
"""

COLLECT_VIDEO_COMMENTS = f"""
SELECT video_id, (held + item_no)::int AS pos, comment_id, comment_text, published_at, author_id
FROM {_PAGE_CHAINS} JOIN ({UNNEST_COMMENT_PAGES}) USING (page_id, video_id)
WHERE is_latest_fetch AND held < 500 AND video_id IN (SELECT video_id FROM {VISITS})
"""

FOLLOW_PAGE_CHAINS = f"""
SELECT DISTINCT ON (first_page_id) first_page_id, video_id,
    CASE
        WHEN next_token IS NULL THEN if(has_error, 'error', 'complete')
        WHEN list_contains(used, next_token) THEN 'loop'
        ELSE 'broken'
    END AS ending,
    len(used) AS n_pages, held + n_items AS n_items, page_id AS last_page_id
FROM {_PAGE_CHAINS}
ORDER BY len(used) DESC
"""

UPSERT_FETCHED_COMMENTS = f"""
SELECT comment_id, winner.video_id, winner.author_id, winner.published_at, winner.comment_text,
    seen_at,
    CASE
        WHEN original.video_id IS NULL THEN 'inserted'
        WHEN original.comment_text IS DISTINCT FROM winner.comment_text THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM (
    FROM (
        SELECT *, received_at AS seen_at FROM {COMMENTS}
        UNION ALL BY NAME
        SELECT item.*, fetched_at AS seen_at
        FROM ({UNNEST_COMMENT_PAGES}) AS item JOIN comment_pages USING (page_id)
        WHERE comment_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY comment_id ORDER BY seen_at DESC, page_id DESC NULLS LAST, item_no DESC
    ) = 1
) AS winner
LEFT JOIN {COMMENTS} AS original USING (comment_id)
"""
