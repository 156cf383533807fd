"""Table builders, jobs and analyses for the listening and trip domains."""
