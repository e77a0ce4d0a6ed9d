"""DataFrame operators: staging, access, calendars, the visit cube, marts and reports."""
