"""Fixed labels and default parameters of the status jobs."""

# The snapshot instant the bundled extracts were taken at (local wall-clock, no zone).
DEFAULT_AS_OF = "2024-01-15 18:00:00"

# Board state labels, as published on the board.
ON_CALL = "En llamada"
AVAILABLE = "Disponible"

# Shift-type label of a working shift (compared ignoring case and accents) and its type id.
WORKING_SHIFT_LABEL = "jornada laboral"
WORKING_SHIFT_TYPE_ID = 1

# Call state of a call leg handed over by a transfer: its owner is no longer on it.
HANDED_OVER_STATE = 3

# Planned shifts starting at this hour are placeholders, not real shifts.
PLACEHOLDER_HOUR = "00:00:00"

# Pause kinds counted on the cards: card column -> exact shift-type label.
CARD_PAUSE_LABELS = {
    "agentes_en_break": "Break",
    "agentes_en_baño": "Baño",
    "agentes_en_almuerzo": "Almuerzo",
}

# Allowed length of an open pause in seconds, by kind (matched ignoring case and accents).
PAUSE_LIMIT_SECONDS = {"break": 900, "baño": 600, "almuerzo": 3600}
DEFAULT_PAUSE_LIMIT_SECONDS = 1800

# The automatic dialer account, which owns a large share of all calls.
DIALER_ACCOUNT_ID = 1

# The change feeds are stamped by the servers' clock, which is so many hours ahead of the sources' local time.
SERVER_CLOCK_AHEAD_HOURS = 5
