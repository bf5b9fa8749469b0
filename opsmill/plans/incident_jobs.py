"""What the logs said while alerts were firing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmill.operators import incidents
from opsmill.plans.alert_jobs import alert_timeline
from opsmill.plans.log_jobs import log_documents


def incident_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each alert that fired, with the documents and errors that its namespace logged meanwhile."""
    return incidents.with_logs(incidents.of_alerts(alert_timeline(spark, root)), log_documents(spark, root))
