"""Follow-up analyses of locations, Timesheets adoption, users and trial conversion."""
