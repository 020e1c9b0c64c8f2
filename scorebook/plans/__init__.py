"""Plans: staging, the seven table builders, the whole build, reports and quality checks."""
