"""Tables, files and feeds: names and schemas, CSV, the intake feed, versioned storage."""
