SELECT DISTINCT doc_id, CAST(model_vector AS DOUBLE[]) AS direction
FROM notice_vectors
WHERE len(model_vector) = 768 AND len([x FOR x IN model_vector IF isfinite(x)]) = 768
  AND len([x FOR x IN model_vector IF x <> 0]) > 0
