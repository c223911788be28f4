"""Generate quotes from applications and issue policies."""
