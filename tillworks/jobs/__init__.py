"""Jobs that apply operators or models to their input, write the results and report on them."""
