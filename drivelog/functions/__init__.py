"""Column functions: paths and names, time conversions, format sniffing, image codecs."""
