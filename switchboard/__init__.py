"""Live contact-centre workforce status on Spark.

From telephony, workforce-clock and HR tables the library works out who is
connected, on a call, paused or available, publishes head counts and a
per-person status board, and derives the call, workforce and data-quality
reports built on the same sources.  Every job is a composition of DataFrame
operations that Catalyst plans; nothing is collected on the driver.
"""

from switchboard.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
