SELECT * FROM audience_histogram
