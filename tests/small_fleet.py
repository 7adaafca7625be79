"""Synthetic fleet data, small enough to compute every expected result by hand."""

from tests.support import at

REGISTRY = [
    ("RT01", "Router Alpha", "Medan"),
    ("RT02", "Router Beta", "Bogor"),
    ("SW01", "zte switch", "Medan"),
    ("SW02", "zte switch", "Bogor"),
    ("AP01", "model a-b", "Medan"),
    ("AP02", "samsung", "Bogor"),
]

# SW01 has the five latest records for its model, AP02 has no logs, and XX99 is not in the registry.
_REPORTS = [
    ("RT01", 0, "online"),
    ("SW02", 1, "standby"),
    ("RT02", 2, "online"),
    ("RT01", 3, "ONLINE"),
    ("AP01", 4, None),
    *(("SW01", minute, "online") for minute in range(5, 10)),
    ("RT01", 10, "online"),
    ("RT01", 10, "offline"),
    ("XX99", 11, "online"),
    ("RT01", None, "standby"),
]
LOGS = [
    (
        f"L{index}",
        device_id,
        None if minute is None else at(minutes=minute),
        status,
        at(hours=index),
    )
    for index, (device_id, minute, status) in enumerate(_REPORTS)
]

SUMMARY = [
    ("AP01", "model a-b", "Medan", 0, 0, 0, 0),
    ("RT01", "Router Alpha", "Medan", 2, 1, 1, 5),
    ("RT02", "Router Beta", "Bogor", 1, 0, 0, 1),
    ("SW01", "zte switch", "Medan", 5, 0, 0, 5),
    ("SW02", "zte switch", "Bogor", 0, 0, 1, 1),
]

CSV = "log_id,device_id,timestamp,status\n" + "".join(
    f"{log_id},{device_id},{timestamp.isoformat() if timestamp else ''},{status or ''}\n"
    for log_id, device_id, timestamp, status, _ in reversed(LOGS)
)
