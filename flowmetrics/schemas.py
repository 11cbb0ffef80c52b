"""Fixed schemas of the tool's operational tables and of the upload inputs.

Column names keep the tool's camelCase. Timestamps are instants (``timestamp``), never
``timestamp_ntz``, so epoch arithmetic and event-time watermarks apply to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS, BIN = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


TABLES: dict[str, T.StructType] = {
    "execution_entity": _schema(
        ("id", L),
        ("workflowId", S),
        ("finished", B),
        ("mode", S),
        ("startedAt", TS),
        ("stoppedAt", TS),
        ("waitTill", TS),
        ("data", S),
    ),
    "workflow_entity": _schema(
        ("id", S),
        ("name", S),
        ("active", B),
        ("createdAt", TS),
        ("updatedAt", TS),
        ("nodes", S),
        ("connections", S),
        ("settings", S),
    ),
    "credentials_entity": _schema(
        ("id", S), ("name", S), ("type", S), ("createdAt", TS), ("updatedAt", TS)
    ),
    "tag_entity": _schema(("id", S), ("name", S), ("createdAt", TS)),
    "workflows_tags_tag_entity": _schema(("workflowId", S), ("tagId", S)),
    "workflow_exports": _schema(("path", S), ("body", S)),
    "form_submissions": _schema(("submission_id", S), ("form_workflow_id", S), ("submittedAt", TS)),
    "uploaded_files": _schema(
        ("submission_id", S),
        ("file_name", S),
        ("modificationTime", TS),
        ("length", L),
        ("content", BIN),
    ),
}

#: The five relational tables of the tool's database.
OPERATIONAL = (
    "execution_entity",
    "workflow_entity",
    "credentials_entity",
    "tag_entity",
    "workflows_tags_tag_entity",
)

#: Record schema of one uploaded order file line.
ORDER_FIELDS = ("order_id", "customer_ref", "order_date", "amount", "currency")
