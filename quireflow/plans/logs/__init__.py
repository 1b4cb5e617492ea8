"""Jobs that replay, republish and audit event logs."""
