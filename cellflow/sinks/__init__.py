"""Writers: single-file hourly publishing, hour-partitioned tables, dashboard senders, document folders."""
