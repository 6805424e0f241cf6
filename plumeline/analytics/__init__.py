"""Dashboard analytics: sensor health, alarms, signal quality, waste and job run history."""
