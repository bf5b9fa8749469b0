-- Pod labels promoted to columns; the first occurrence of a key wins, values kept exactly.
SELECT container_id, pod, namespace,
    label_values[list_position(label_keys, 'app')] AS app,
    label_values[list_position(label_keys, 'app.kubernetes.io/part-of')] AS part_of,
    label_values[list_position(label_keys, 'team')] AS team
FROM pods
