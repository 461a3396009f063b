from sparkfixtures import data_root, odd, sf001, sf01, spark

__all__ = ["data_root", "odd", "sf001", "sf01", "spark"]
