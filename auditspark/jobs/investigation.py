"""Jobs about one person, one prompt or one key, over all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT
from ..plans import compromise, conversations, investigation, keys
from ..plans.detections import takeover_candidates
from ..plans.library import typed
from ..session import run_folder
from ..sinks.erasure import dated, erase_person, event_table
from ..sinks.tables import read_partitioned, write_partitioned
from ..sources.chats import failed_fetches
from .common import Feeds


def _events(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return investigation.personal_events(f.events(chats=True), f.logs(), f.table("otel_records"))


def investigate_user(spark: SparkSession, root: str) -> DataFrame:
    """The timeline of the busiest user seen on both platforms."""
    person = investigation.busiest_shared_user(_events(spark, root))
    return investigation.investigate_user(_events(spark, root), person.scalar())


def erase_user(spark: SparkSession, root: str) -> DataFrame:
    """Store the events of all feeds and erase those of the busiest user seen on both platforms."""
    out = run_folder(spark, "erase_user")
    table = event_table(f"{out}/events")
    table.replace(dated(_events(spark, root)))
    person = investigation.busiest_shared_user(table.read(spark))
    return erase_person(spark, table, person.scalar(), f"{out}/report")


def prompt_traces(spark: SparkSession, root: str) -> DataFrame:
    return investigation.prompt_traces(Feeds(spark, root).table("otel_records"))


def _audit_history(f: Feeds) -> DataFrame:
    return f.table("audit_archive").unionByName(f.table("audit_records"), allowMissingColumns=True)


def key_owner_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of owner over the audit archive and the present feed."""
    return keys.key_owner_changes(_audit_history(Feeds(spark, root)))


def api_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The state of every API key after the audit archive and both present feeds."""
    f = Feeds(spark, root)
    return keys.api_key_inventory(keys.key_states(keys.key_events(f.table("activity_records"), _audit_history(f))))


def _written(f: Feeds) -> DataFrame:
    return conversations.written_messages(f.chats(raw=False), f.logs())


def export_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The transcripts of both chat products, stored by feed, beside the chats that could not be fetched."""
    f, out = Feeds(spark, root), run_folder(spark, "export_conversations")
    failed_fetches(f.table("chat_listing"), f.table("chat_details")).write.parquet(f"{out}/failed_chats")
    transcripts = conversations.export_conversations(_written(f), f.table("chat_files"))
    write_partitioned(transcripts, f"{out}/transcripts", ["vendor"])
    return read_partitioned(spark, f"{out}/transcripts").select(*transcripts.columns)


def register_leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Access secrets in chats, their files, conversation logs and agent telemetry."""
    f = Feeds(spark, root)
    return conversations.register_leaked_secrets(_written(f), f.table("chat_files"), f.table("otel_records"))


def trace_compromise(spark: SparkSession, root: str) -> DataFrame:
    """What could be reached from the accounts with many failed logins."""
    f = Feeds(spark, root)
    attacked = takeover_candidates(f.events(where=typed(FAILED_AUTH_ACTIVITY, FAILED_AUTH_AUDIT)))
    start = attacked.select(compromise.entity("email", "user_email").alias("entity"), F.col("first_flagged").alias("reached_at"))
    return compromise.trace_compromise(f.events(), start)
