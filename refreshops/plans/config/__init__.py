"""Update and report on the job configuration."""
