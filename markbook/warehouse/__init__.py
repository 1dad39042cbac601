"""Star schema storage: tables, SQL catalog registration and published views."""
