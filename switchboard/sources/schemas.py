"""Declared schemas of the ten source tables.

The sources ship no DDL, so the column names and types the jobs rely on are
declared here once.  Every reader checks what it got against these.
"""

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TELEPHONY = ("usersv2", "calls", "transfers", "campaigns", "operations", "operation_user")
WORKFORCE_HR = ("ciu", "schedule", "schedule_types", "candidates")

SCHEMAS = {
    "usersv2": _struct(("id", _L), ("rrhh_id", _L), ("extension", _S), ("document", _S),
                       ("username", _S), ("available", _I), ("updated_at", _TS)),
    "calls": _struct(("id", _L), ("user_id", _L), ("campaign_id", _L), ("state_id", _I),
                     ("phone_number", _S), ("start", _TS), ("end", _TS)),
    "transfers": _struct(("call_id", _L), ("user_id", _L)),
    "campaigns": _struct(("id", _L), ("name", _S), ("operation_id", _L)),
    "operations": _struct(("id", _L), ("name", _S)),
    "operation_user": _struct(("user_id", _L), ("operation_id", _L)),
    "ciu": _struct(("schedule_id", _L), ("schedule_type_id", _L), ("date_start", _D),
                   ("hour_start", _S), ("date_end", _D), ("hour_end", _S), ("created_at", _TS)),
    "schedule": _struct(("id", _L), ("user_id", _L), ("schedule_type_id", _L), ("date_start", _D),
                        ("hour_start", _S), ("date_end", _D), ("hour_end", _S)),
    "schedule_types": _struct(("id", _L), ("name", _S)),
    "candidates": _struct(("id", _L), ("id_number", _S), ("first_name", _S), ("middle_name", _S),
                          ("last_name", _S), ("second_last_name", _S)),
}

TABLES = TELEPHONY + WORKFORCE_HR


def _changes(*columns):
    return T.StructType([T.StructField("change_id", _L), T.StructField("changed_at", _TS), *columns])


# Change feeds: one row for each change, holding the changed row as it stands after it.
_DELETED, _RECORD = T.StructField("deleted", T.BooleanType()), T.StructField("record_id", _L)
CHANGE_FEEDS = {
    "account_changes": _changes(_DELETED, *SCHEMAS["usersv2"].fields),
    "call_changes": _changes(_DELETED, *SCHEMAS["calls"].fields),
    "transfer_changes": _changes(*SCHEMAS["transfers"].fields),
    "clock_changes": _changes(_DELETED, _RECORD, *SCHEMAS["ciu"].fields),
}
DECLARED = SCHEMAS | CHANGE_FEEDS

BOARD_COLUMNS = ("Cedula", "Nombre", "Usuario", "Campana", "Skill",
                 "extension", "Estado", "Telefono", "Tiempo")
BOARD_SCHEMA = _struct(*[(c, _S) for c in BOARD_COLUMNS])

CARD_COLUMNS = ("agentes_conectados", "agentes_en_llamada", "agentes_disponibles",
                "agentes_en_pausa", "agentes_en_break", "agentes_en_baño", "agentes_en_almuerzo")
CARDS_SCHEMA = _struct(*[(c, _L) for c in CARD_COLUMNS])


class SchemaMismatch(ValueError):
    """A source table does not have the declared column names and types."""


def check_schema(name, actual, expected=None):
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    expected = expected or DECLARED[name]
    got = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in got:
            problems.append(f"missing column {field.name}")
        elif got[field.name] != field.dataType:
            problems.append(f"{field.name} is {got[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
