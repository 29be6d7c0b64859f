WITH interests AS (
    SELECT session_id,
        list_sort(list_distinct(list(nullif(search_keyword, '')))) AS keywords,
        list_sort(list_distinct(list(click_category_id))) AS categories
    FROM actions
    GROUP BY session_id
)
SELECT sessions.* EXCLUDE (paid),
    coalesce(array_to_string(keywords, ','), '') AS search_keywords,
    coalesce(array_to_string(categories, ','), '') AS click_category_ids
FROM sessions JOIN interests USING (session_id)
