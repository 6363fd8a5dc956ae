-- Twice the area under Student's density beyond t_stat, by the trapezoid rule in log(distance).
0.2 * list_sum([
  exp(i / 10 + lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2
      - (dof + 1) / 2 * ln(1 + pow(abs(t_stat) + exp(i / 10), 2) / dof))
  FOR i IN range(-350, 350)])
