SELECT * FROM prediction_audits WHERE model_name IS NOT NULL AND actual IN (0, 1) AND predicted IN (0, 1)
