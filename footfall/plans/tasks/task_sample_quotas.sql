SELECT * FROM sample_quotas
