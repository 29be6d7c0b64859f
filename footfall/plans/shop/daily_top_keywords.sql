WITH days AS (
    SELECT ts::DATE AS action_date, lower(trim(search_keyword, ' ')) AS term,
        count(DISTINCT session_id) AS sessions, count(*) AS searches
    FROM actions
    WHERE trim(search_keyword, ' ') <> ''
    GROUP BY ALL
)
SELECT d.action_date, d.term,
    row_number() OVER (PARTITION BY d.action_date ORDER BY d.sessions DESC, d.searches DESC, d.term)::INT
        AS term_rank,
    d.sessions, d.searches, coalesce(p.sessions, 0) AS previous_sessions
FROM days d LEFT JOIN days p ON p.term = d.term AND p.action_date = d.action_date - 1
QUALIFY term_rank <= 10
