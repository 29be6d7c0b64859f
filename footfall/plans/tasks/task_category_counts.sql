SELECT * FROM audience_categories
