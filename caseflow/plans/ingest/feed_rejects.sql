SELECT line_id, pull_date, reason, payload FROM {{checked_feed}} WHERE reason IS NOT NULL
