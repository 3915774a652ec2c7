-- Container samples with repeats once, absent interface as '' and end markers flagged.
SELECT DISTINCT metric, job, instance, id, coalesce(interface, '') AS interface, ts, value,
       value IS NULL AS is_end
FROM container_samples
