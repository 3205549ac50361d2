"""Plans: wiring of operators into layers, layer jobs that persist tables, and
entry functions taking ``(spark, data_dir)``."""
