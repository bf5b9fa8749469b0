-- Distinct non-null namespaces of the pod info metric.
SELECT DISTINCT namespace FROM metric_samples
WHERE metric = 'kube_pod_info' AND namespace IS NOT NULL
