SELECT batch_id FROM {{ latest_audits }}
WHERE upper(status) IN ('SUCCESS', 'SUCCESS_WITH_REJECTIONS')
  AND batch_id NOT IN (SELECT batch_id FROM batch_attempts)
