"""Column expressions for identifiers, durations, wall-clock times and call-centre business rules."""
