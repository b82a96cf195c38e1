"""Store administration: initialization, backups, file layout, ad hoc SQL and publishing."""
