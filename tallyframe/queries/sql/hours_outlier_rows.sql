WITH observations AS (SELECT record_id, sex AS box, hours_per_week AS value FROM @lenient_census)
SELECT record_id, box AS sex, value AS hours_per_week, if(value < lower_fence, 'low', 'high') AS side,
       if(value < lower_fence, lower_fence, upper_fence) AS fence
FROM @fenced WHERE value < lower_fence OR value > upper_fence
