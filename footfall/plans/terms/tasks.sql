-- The parameters of each task as text, null where unset or where the JSON has the wrong shape.
task_json AS (
    SELECT task_id,
        CASE WHEN json_valid(task_param) THEN task_param::JSON END AS parsed,
        CASE WHEN json_type(parsed) = 'OBJECT'
                  AND list_has_all(['ARRAY', 'NULL'], json_type(parsed, '$.*'))
             THEN parsed END AS param
    FROM analysis_task
),
task_texts AS (
    SELECT task_id,
        nullif(param ->> '$.startDate[0]', '') AS start_date,
        nullif(param ->> '$.endDate[0]', '') AS end_date,
        nullif(param ->> '$.startAge[0]', '') AS start_age,
        nullif(param ->> '$.endAge[0]', '') AS end_age,
        regexp_extract_all(nullif(param ->> '$.professionals[0]', ''), '[^,]+') AS professionals,
        regexp_extract_all(nullif(param ->> '$.cities[0]', ''), '[^,]+') AS cities,
        nullif(param ->> '$.sex[0]', '') AS sex,
        regexp_extract_all(nullif(param ->> '$.keywords[0]', ''), '[^,]+') AS keywords,
        regexp_extract_all(nullif(param ->> '$.categoryIds[0]', ''), '[^,]+') AS category_ids,
        regexp_extract_all(nullif(param ->> '$.targetPageFlow[0]', ''), '[^,]+') AS page_flow
    FROM task_json
),
tasks AS MATERIALIZED (
    SELECT * REPLACE (
        try_cast(start_date AS DATE) AS start_date, try_cast(end_date AS DATE) AS end_date,
        try_cast(start_age AS BIGINT) AS start_age, try_cast(end_age AS BIGINT) AS end_age)
    FROM task_texts
    WHERE try_cast(start_date AS DATE)::VARCHAR = start_date AND length(start_date) = 10
        AND try_cast(end_date AS DATE)::VARCHAR = end_date AND length(end_date) = 10
        AND len(list_filter(list_concat([start_age, end_age], category_ids, page_flow),
                            lambda entry: NOT regexp_full_match(entry, '-?\d{1,18}'))) = 0
),
task_sessions AS (
    SELECT task_id, session_id, min(user_id) AS user_id, min(ts) AS start_time,
        date_diff('second', min(ts), max(ts)) AS visit_length, count(*) AS step_length,
        list(DISTINCT search_keyword) AS searched, list(DISTINCT click_category_id) AS clicked
    FROM tasks JOIN actions ON filed BETWEEN start_date AND end_date
    GROUP BY task_id, session_id
),
screened AS (
    SELECT s.* EXCLUDE (searched, clicked), u.age, u.professional, u.city, u.sex,
        start_age IS NULL OR end_age IS NULL OR u.age BETWEEN start_age AND end_age AS pass_age,
        professionals IS NULL OR list_contains(professionals, u.professional) AS pass_professional,
        cities IS NULL OR list_contains(cities, u.city) AS pass_city,
        t.sex IS NULL OR u.sex = t.sex AS pass_sex,
        keywords IS NULL OR list_has_any(keywords, searched) AS pass_keyword,
        category_ids IS NULL OR list_has_any(category_ids::BIGINT[], clicked) AS pass_category
    FROM task_sessions s JOIN tasks t USING (task_id) JOIN user_info u USING (user_id)
),
eligible AS (
    SELECT * FROM screened
    WHERE pass_age AND pass_professional AND pass_city AND pass_sex AND pass_keyword AND pass_category
),
audience_actions AS (
    SELECT task_id, actions.*
    FROM eligible JOIN tasks USING (task_id) JOIN actions USING (session_id)
    WHERE filed BETWEEN start_date AND end_date
),
audience_events AS (
    SELECT task_id, category_events.*
    FROM eligible JOIN tasks USING (task_id) JOIN category_events USING (session_id)
    WHERE filed BETWEEN start_date AND end_date
),
audience_histogram AS (
    SELECT task_id, count(session_id) AS session_count,
        count(*) FILTER (visit_length BETWEEN 0 AND 3) AS visit_1s_3s,
        count(*) FILTER (visit_length BETWEEN 4 AND 6) AS visit_4s_6s,
        count(*) FILTER (visit_length BETWEEN 7 AND 9) AS visit_7s_9s,
        count(*) FILTER (visit_length BETWEEN 10 AND 30) AS visit_10s_30s,
        count(*) FILTER (visit_length BETWEEN 31 AND 60) AS visit_30s_60s,
        count(*) FILTER (visit_length BETWEEN 61 AND 180) AS visit_1m_3m,
        count(*) FILTER (visit_length BETWEEN 181 AND 600) AS visit_3m_10m,
        count(*) FILTER (visit_length BETWEEN 601 AND 1800) AS visit_10m_30m,
        count(*) FILTER (visit_length > 1800) AS visit_30m,
        count(*) FILTER (step_length BETWEEN 1 AND 3) AS step_1_3,
        count(*) FILTER (step_length BETWEEN 4 AND 6) AS step_4_6,
        count(*) FILTER (step_length BETWEEN 7 AND 9) AS step_7_9,
        count(*) FILTER (step_length BETWEEN 10 AND 30) AS step_10_30,
        count(*) FILTER (step_length BETWEEN 31 AND 60) AS step_30_60,
        count(*) FILTER (step_length > 60) AS step_60
    FROM tasks LEFT JOIN eligible USING (task_id)
    GROUP BY task_id
),
audience_categories AS (
    SELECT task_id, category_id, sum(clicks)::BIGINT AS click_count,
        sum(orders)::BIGINT AS order_count, sum(pays)::BIGINT AS pay_count
    FROM audience_events
    GROUP BY ALL
),
top_categories AS (
    SELECT * FROM audience_categories
    QUALIFY row_number() OVER (
        PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    ) <= 10
),
top_sessions AS (
    SELECT task_id, category_id, session_id, count(*) AS click_count
    FROM audience_events SEMI JOIN top_categories USING (task_id, category_id)
    WHERE clicks = 1
    GROUP BY task_id, category_id, session_id
    QUALIFY row_number() OVER (PARTITION BY task_id, category_id ORDER BY count(*) DESC, session_id) <= 10
),
sample_quotas AS (
    SELECT *,
        least(session_count,
              session_count * (100 // count(DISTINCT start_date) OVER (PARTITION BY task_id))
                  // sum(session_count) OVER (PARTITION BY task_id, start_date))::BIGINT AS quota
    FROM (
        SELECT task_id, start_time::DATE AS start_date, hour(start_time)::INT AS start_hour,
            count(*) AS session_count
        FROM eligible
        GROUP BY ALL
    )
)
