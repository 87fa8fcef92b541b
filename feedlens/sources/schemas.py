"""The schemas of the service's input tables and dumps."""

INPUT_TABLES = {
    "accounts": (
        "account_id BIGINT, username STRING, name STRING, "
        "followers ARRAY<STRING>, following ARRAY<STRING>, joined STRING"
    ),
    "posts": "post_id BIGINT, username STRING, name STRING, text STRING, created_at STRING",
    "post_messages": (
        "msg_offset BIGINT, topic STRING, msg_partition INT, "
        "msg_key BINARY, msg_value BINARY, ts TIMESTAMP"
    ),
    "post_drafts": "draft_id BIGINT, username STRING, text STRING, ts TIMESTAMP",
    "follow_requests": "seq BIGINT, follower STRING, followee STRING, op STRING, ts TIMESTAMP",
    "page_requests": (
        "request_id BIGINT, viewer STRING, route STRING, owner_name STRING, ts TIMESTAMP"
    ),
    "signups": "seq BIGINT, username STRING, name STRING, ts TIMESTAMP",
    "account_lines": "line_no BIGINT, line STRING",
    "post_lines": "line_no BIGINT, line STRING",
}

# The known fields of a dump line and their types.
ACCOUNT_FIELDS = {
    "username": "string",
    "name": "string",
    "followers": "array<string>",
    "following": "array<string>",
}
POST_FIELDS = {"username": "string", "text": "string", "created_at": "string"}
