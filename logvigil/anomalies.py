"""Traffic classes and their parameters, shared by anomaly injection and the detection rules."""

from typing import NamedTuple

from logvigil.functions.times import MILLISECOND, SECOND

# Display names by class index.
NORMAL_CATEGORY = "not anomalous"
BINARY_CLASSES = {0: NORMAL_CATEGORY, 1: "anomalous"}
STANDARD_CLASSES = {
    0: NORMAL_CATEGORY,
    1: "slow_burst",
    2: "ddos",
    3: "error_spike",
    4: "cross_field",
    5: "false_positive",
    6: "size_anomaly",
}


class BurstConfig(NamedTuple):
    """Inclusive ranges for the number of requests in a burst and for the gaps between them."""

    steps: tuple[int, int]
    gap: tuple[int, int]
    gap_unit: int


# Request timing for normal traffic and burst anomalies.
NORMAL_GAP_MS = (100, 500)
BURSTS = {
    "error_spike": BurstConfig(steps=(5, 10), gap=(0, 60), gap_unit=SECOND),
    "ddos": BurstConfig(steps=(30, 100), gap=(0, 2000), gap_unit=MILLISECOND),
    "slow_burst": BurstConfig(steps=(30, 100), gap=(60, 600), gap_unit=SECOND),
}
SINGLE_ROW_CATEGORIES = ("size_anomaly", "false_positive", "cross_field")
ANOMALY_CATEGORIES = (*BURSTS, *SINGLE_ROW_CATEGORIES)

# Field values that identify error spikes, oversized responses and cross-field anomalies.
SPIKE_STATUSES = (301, 302, 403, 404, 500)
SPIKE_MAX_SIZE = 200
OVERSIZE_FACTOR = (2, 5)
ADMIN_PATH = "/internal/admin/access"
ADMIN_STATUSES = (200, 503)

FIRST_ERROR_STATUS = 400

# Lookback window for the client requests included as context for an alert.
CONTEXT_SECONDS = 60
