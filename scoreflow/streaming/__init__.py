"""The scoring service and the streaming queries that consume and monitor its topics."""
