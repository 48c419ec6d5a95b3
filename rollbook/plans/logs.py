"""Send-log analysis: classify each logged HTTP exchange and summarise sending runs.

The registry signals an expired session in several ways (401/403, a redirect to
the login page, a login page served with status 200, or an 'expired' text), so
each exchange is labelled once here and every report reuses the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.tables import read_table

# Text of the page shown to a signed-in user; a login page lacks it.
SIGNED_IN_MARKER = "selamat datang di aplikasi skrining"


def _contains(c: Column, needle: str) -> Column:
    return F.coalesce(c.contains(needle), F.lit(False))


def label_exchanges(log: DataFrame, marker: str = SIGNED_IN_MARKER) -> DataFrame:
    """Add ``network_error``, ``expired``, ``login_ok`` and ``accepted`` to each log row.

    * ``expired``: no response, 401/403, a redirect to a login path, a login page
      without the signed-in marker, or an 'expired' message in the body.
    * ``login_ok`` (login and relogin rows only): status 200 or 302, except a 200
      that is a login page.
    * ``accepted`` (request rows): status 200, no error, no login page in the body.
    """
    body = F.lower(F.col("body"))
    login_page = _contains(body, "login") & ~_contains(body, marker.lower())
    redirect_login = F.coalesce(F.exists("redirects", lambda r: F.lower(r).contains("login")), F.lit(False))
    network_error = F.col("error").isNotNull()
    expired = (
        network_error
        | F.col("status").isNull()
        | F.col("status").isin(401, 403)
        | redirect_login
        | login_page
        | _contains(body, "session expired")
        | (_contains(body, "sesi") & _contains(body, "expired"))
    )
    status_ok = F.coalesce(F.col("status").isin(200, 302), F.lit(False))
    login_ok = F.when(
        F.col("kind").isin("login", "relogin"), status_ok & ~((F.col("status") == 200) & login_page)
    )
    accepted = (
        (F.col("kind") == "request")
        & F.coalesce(F.col("status") == 200, F.lit(False))
        & ~network_error
        & ~_contains(body, "login")
    )
    return log.select(
        "*",
        network_error.alias("network_error"),
        F.coalesce(expired, F.lit(False)).alias("expired"),
        login_ok.alias("login_ok"),
        accepted.alias("accepted"),
    )


def classify_responses(spark: SparkSession, root: str, marker: str = SIGNED_IN_MARKER) -> DataFrame:
    """One labelled row per logged exchange (repeats kept)."""
    labelled = label_exchanges(read_table(spark, root, "response_log"), marker)
    return labelled.select("run_id", "kind", "ordinal", "sent_at", "network_error", "expired", "login_ok")


def run_summary(spark: SparkSession, root: str, marker: str = SIGNED_IN_MARKER) -> DataFrame:
    """Per sending run: attempts, network errors, expiries, failed first login, re-login outcomes."""
    lab = label_exchanges(read_table(spark, root, "response_log"), marker)
    req = F.col("kind") == "request"
    relogin = F.col("kind") == "relogin"
    first_login_ok = F.min_by("login_ok", F.when(F.col("kind") == "login", F.col("sent_at")))
    return lab.groupBy("run_id").agg(
        F.count_if(req & ~F.col("network_error")).alias("attempts"),
        F.count_if(req & F.col("network_error")).alias("network_errors"),
        F.count_if(req & ~F.col("network_error") & F.col("expired")).alias("expiries"),
        F.when(first_login_ok == F.lit(False), 1).otherwise(0).cast("int").alias("login_failed"),
        F.count_if(relogin & F.col("login_ok")).alias("relogin_ok"),
        F.count_if(relogin & ~F.col("login_ok")).alias("relogin_failed"),
    )


def duplicate_sends(spark: SparkSession, root: str) -> DataFrame:
    """Records the log shows as accepted more than once (retries or restarts)."""
    lab = label_exchanges(read_table(spark, root, "response_log"))
    return (
        lab.where(F.col("accepted"))
        .groupBy("source", "ordinal")
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.countDistinct("run_id").alias("runs"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
        .where(F.col("accepted") >= 2)
    )
