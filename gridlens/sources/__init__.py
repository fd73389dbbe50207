"""Sources and sinks: raw tables, meter text files, reports and models."""
