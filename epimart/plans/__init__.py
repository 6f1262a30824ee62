"""Jobs that stage the reports and build, publish and update the country mart."""
