"""Table readers, message sources and sinks, and the folder-based table store."""
