SELECT * FROM top_categories
