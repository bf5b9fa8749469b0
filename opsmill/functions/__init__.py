"""Column-level helpers: number cleaning, IEEE arithmetic, message templates."""
