"""The standard reports and charts, using flight duration instead of delay as the measure."""
