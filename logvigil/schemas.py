"""Field names and table schemas."""

TEXT_FIELDS = ("ip", "method", "path", "referrer", "user_agent")
NUMBER_FEATURES = ("status", "size", "unix_time")
FEATURES = NUMBER_FEATURES + TEXT_FIELDS
PROFILE_FIELDS = ("ip", "method", "path", "status", "referrer", "user_agent")

RECORD_FIELDS = (
    "ip",
    "time",
    "method",
    "path",
    "status",
    "size",
    "referrer",
    "user_agent",
)
LABEL_FIELDS = ("anomalous", "category")
TRAINING_FIELDS = RECORD_FIELDS + LABEL_FIELDS

# Fields of a published JSON message.
WIRE_FIELDS = (
    "ip_address",
    "date_time",
    "request_type",
    "request_arg",
    "status_code",
    "response_size",
    "referrer",
    "user_agent",
)

# Message fields after casting and renaming for scoring.
REQUEST_FIELDS = (
    "ip",
    "method",
    "path",
    "status",
    "size",
    "referrer",
    "user_agent",
    "event_time",
    "unix_time",
)

TABLE_SCHEMAS = {
    "access_lines": "line_id bigint, log_file string, line_no bigint, value string",
    "topic_messages": (
        "message_id bigint, topic string, partition_no int, key binary, value binary, "
        "timestamp timestamp_ltz"
    ),
    "labelled_requests": (
        "row_id bigint, ip string, time timestamp_ntz, method string, path string, status int, "
        "size bigint, referrer string, user_agent string, anomalous int, category string"
    ),
    "label_arrivals": "row_id bigint, labelled_at timestamp_ltz",
    "labelled_csv_lines": "line_id bigint, csv_file string, line_no bigint, value string",
    "past_binary_scores": (
        "request_id bigint, model string, label double, prediction double, raw_score double"
    ),
    "past_class_scores": "request_id bigint, model string, label double, prediction double",
    "class_names": "class_index int, category string",
    "saved_vocabulary": "field string, term string, term_index int",
    "saved_forest_nodes": (
        "detector string, tree_no int, node_no int, feature string, threshold double, "
        "left_indices array<int>, class_counts array<bigint>"
    ),
}
