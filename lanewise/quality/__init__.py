"""Data quality reports on what a permissive load would silently drop, corrupt or overcount."""
