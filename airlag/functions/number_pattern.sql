-- What a trimmed cell must look like to count as a number.
SELECT '(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)'
