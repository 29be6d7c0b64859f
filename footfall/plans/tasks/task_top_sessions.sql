SELECT * FROM top_sessions
