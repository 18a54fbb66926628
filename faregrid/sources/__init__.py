"""Sources and sinks: landing directories, trip deliveries, the zone lookup and stored tables."""
