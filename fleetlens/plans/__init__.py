"""End-to-end batch jobs: read inputs, compute KPI tables, publish and report."""
